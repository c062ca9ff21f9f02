"""Match observations against existing customers without creating new ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.identifiers import with_normalized_name
from lendlake.functions.sql import exprs, literals
from lendlake.operators.joins import lookup_join
from lendlake.operators.ordered import with_totals_before
from lendlake.operators.picks import earliest_per_key
from lendlake.operators.similarity import match_within_two_edits
from lendlake.plans.identity.keys import (
    MATCH_RULES,
    MatchRule,
    match_keys,
    normalize,
    rule_rank,
)
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake

CUSTOMER_PRIORITY_ORDER = ("created_at", "customer_key")


def earliest_customer_per_key(
    customers: DataFrame, rules: Sequence[MatchRule] = MATCH_RULES
) -> DataFrame:
    """Return the earliest-created customer for each match ``key``."""
    customer_match_keys = customers.selectExpr(
        f"explode({match_keys(rules)}) AS key", *CUSTOMER_PRIORITY_ORDER
    )
    return earliest_per_key(customer_match_keys, ["key"], CUSTOMER_PRIORITY_ORDER)


def rule_name(key: str) -> str:
    """Return SQL for the name of the rule that produced a match key."""
    return (
        f"get(array({literals(rule.name for rule in MATCH_RULES)}), {rule_rank(key)})"
    )


def rule_confidence(key: str) -> str:
    """Return SQL for the confidence of the rule that produced a match key."""
    return f"get(array({literals(rule.confidence for rule in MATCH_RULES)}), {rule_rank(key)})"


def match_known_customers(observations: DataFrame, customers: DataFrame) -> DataFrame:
    """Match each raw observation to a customer using the highest-priority matching rule."""
    keys = normalize(observations).selectExpr(
        "observation_id", f"explode_outer({match_keys()}) AS key"
    )
    best_matches = (
        lookup_join(keys, earliest_customer_per_key(customers), ["key"])
        .groupBy("observation_id")
        .agg(
            *exprs(
                """min(struct(left(key, 1) AS key, customer_key))
                   FILTER (WHERE customer_key IS NOT NULL) AS best""",
                "coalesce(min(customer_key) != max(customer_key), false) AS needs_review",
            )
        )
    )
    return best_matches.selectExpr(
        "observation_id",
        "best.customer_key",
        f"coalesce({rule_name('best.key')}, 'unmatched') AS match_rule",
        f"{rule_confidence('best.key')} AS confidence",
        "needs_review",
    )


def identity_match_known(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match observations to known customers and flag those with conflicting matches."""
    lake = Lake(spark, input_dir)
    return match_known_customers(
        lake.table("identity_observations"), lake.table("known_customers")
    )


def identity_fuzzy_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fuzzy-match screenings with possibly misspelt names to customers for manual review.

    A candidate has the same date of birth and a name at edit distance 1 or 2. All candidates are
    returned, ranked by distance and then by earliest creation time.
    """
    lake = Lake(spark, input_dir)
    join_keys = ["dob", "full_name_norm"]
    customers = lake.table("known_customers").select(
        *join_keys, *CUSTOMER_PRIORITY_ORDER
    )
    screenings = with_normalized_name(
        lake.table("identity_observations").filter("source = 'aml' AND dob IS NOT NULL")
    ).select("observation_id", *join_keys)
    unmatched = materialize(
        lookup_join(
            screenings, customers.select(*join_keys).distinct(), join_keys, "left_anti"
        )
    )
    fuzzy_matches = match_within_two_edits(
        unmatched, customers, "dob", "full_name_norm"
    )
    customer_names = customers.withColumnRenamed("full_name_norm", "near_text")
    ranked = with_totals_before(
        materialize(
            lookup_join(customer_names, fuzzy_matches, ["dob", "near_text"], "inner")
        ),
        join_keys,
        ["distance", *CUSTOMER_PRIORITY_ORDER],
        better=("sum", "1"),
    )
    return lookup_join(unmatched, ranked, join_keys, "inner").selectExpr(
        "observation_id", "customer_key", "distance", "better + 1 AS candidate_rank"
    )
