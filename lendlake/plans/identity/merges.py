"""Detect duplicate customers and resolve recorded merges to surviving keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lendlake.functions.sql import exprs, labels_where, literal
from lendlake.operators.chains import resolve_roots
from lendlake.operators.joins import lookup_join
from lendlake.operators.picks import earliest_per_key
from lendlake.plans.identity.keys import STRONG_RULES, match_keys, normalize, rule_rank
from lendlake.plans.identity.matching import earliest_customer_per_key
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec

MERGE_PAIR_KEY = ("from_customer_key", "to_customer_key")
MERGE_LOG = TableSpec("silver/merge_proposals", key=MERGE_PAIR_KEY)


def merge_proposals(observations: DataFrame, customers: DataFrame) -> DataFrame:
    """Return unmerged customer pairs matched by two strong signals from the same observation."""
    keys = (
        normalize(observations)
        .selectExpr("observation_id", f"{match_keys(STRONG_RULES)} AS keys")
        .selectExpr("observation_id", "explode(IF(size(keys) > 1, keys, NULL)) AS key")
    )
    match_struct = (
        f"struct(created_at, customer_key, shiftleft(1, {rule_rank('key')}) AS signal)"
    )
    matches = (
        lookup_join(
            keys, earliest_customer_per_key(customers, STRONG_RULES), ["key"], "inner"
        )
        .groupBy("observation_id")
        .agg(expr(f"sort_array(collect_list({match_struct})) AS pointers"))
        .selectExpr("pointers", "array_distinct(pointers.customer_key) AS by_seniority")
    )
    # An observation has at most one match per strong signal, so it yields at most three pairs.
    candidate_pairs = (
        matches.selectExpr(
            "*", "posexplode(by_seniority) AS (elders, from_customer_key)"
        )
        .selectExpr("*", "explode(slice(by_seniority, 1, elders)) AS to_customer_key")
        .selectExpr(
            *MERGE_PAIR_KEY,
            """aggregate(
                   filter(pointers, p -> p.customer_key IN (from_customer_key, to_customer_key)),
                   0, (bits, p) -> bits | p.signal) AS signals""",
        )
    )
    pair_evidence = candidate_pairs.groupBy(*MERGE_PAIR_KEY).agg(
        *exprs("count(*) AS observations", "bit_or(signals) AS signals")
    )
    existing_merges = customers.selectExpr(
        "customer_key", "explode(merges.to_customer_key) AS other"
    ).selectExpr(
        f"stack(2, customer_key, other, other, customer_key) AS ({', '.join(MERGE_PAIR_KEY)})"
    )
    signal_labels = labels_where(
        {
            rule.signal: f"bit_get(signals, {rank}) = 1"
            for rank, rule in enumerate(STRONG_RULES)
        }
    )
    return pair_evidence.join(
        existing_merges, list(MERGE_PAIR_KEY), "left_anti"
    ).selectExpr(
        *MERGE_PAIR_KEY, "observations", f"sort_array({signal_labels}) AS signals"
    )


def customer_merge_proposals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propose merging customers that independent strong signals identify as duplicates.

    Each proposal merges the newer customer into the older one. New proposals are inserted into the
    merge log; existing keys and links are not modified.
    """
    lake = Lake(spark, input_dir, output_dir)
    proposals = materialize(
        merge_proposals(
            lake.table("identity_observations"), lake.table("known_customers")
        )
    )
    lake.stored(MERGE_LOG).insert_absent(proposals)
    return proposals


def customer_survivorship_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List identifiers that must be unique but are shared by multiple customers."""
    stack_args = ", ".join(
        ", ".join([literal(rule.signal), *rule.columns, "''"][:3])
        for rule in STRONG_RULES
    )
    customers = Lake(spark, input_dir).table("known_customers")
    identifiers = customers.selectExpr(
        f"stack({len(STRONG_RULES)}, {stack_args}) AS (guard, value, second_value)",
        "struct(created_at, customer_key) AS holder",
    )
    return (
        identifiers.filter("value IS NOT NULL AND second_value IS NOT NULL")
        .groupBy("guard", "value", "second_value")
        .agg(
            *exprs("count(*) AS customers", "min(holder).customer_key AS survivor_key")
        )
        .filter("customers > 1")
    )


def customer_merge_closure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map every customer key to its surviving key by following merge events transitively.

    Only a customer's latest merge into another existing customer is used. If merges form a cycle,
    the smallest key in the cycle survives.
    """
    customers = Lake(spark, input_dir).table("known_customers")
    keys = customers.selectExpr("customer_key AS node")
    events = (
        customers.selectExpr("customer_key AS node", "inline(merges)")
        .selectExpr("node", "to_customer_key AS parent", "decided_at")
        .filter("node != parent")
        .join(keys.toDF("parent"), "parent", "left_semi")
    )
    edges = earliest_per_key(events, ["node"], ["-unix_micros(decided_at)", "parent"])
    return keys.join(resolve_roots(edges, cut_cycles=True), "node", "left").selectExpr(
        "node AS customer_key",
        "coalesce(root, node) AS surviving_key",
        "coalesce(hops, 0) AS hops",
        "coalesce(cyclic, false) AS cyclic",
    )
