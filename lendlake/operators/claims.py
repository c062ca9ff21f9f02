"""Greedy conflict resolution for claims on sets of keys, equivalent to a sequential scan.

A claim wins if no earlier *winner* shares a key with it, so outcomes form dependency chains. Most
claims are resolved in parallel, since a claim that is the earliest pending one on all its keys must
win (Blelloch, Fineman and Shun, "Greedy sequential maximal independent set and matching are
parallel on average", SPAA 2012). Long chains are scanned sequentially, in chunks of bounded size.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendlake.operators.components import connected_components
from lendlake.operators.joins import lookup_join
from lendlake.operators.ordered import with_totals_before
from lendlake.sources.folders import materialize

MAX_CLAIMS_PER_SCAN = 200_000

# A parallel pass that leaves more than this fraction pending indicates long dependency chains.
STALL_RATIO = 0.75


def select_winning_claims(
    claims: DataFrame, claims_per_walk: int | None = None
) -> DataFrame:
    """Select the winners among ``(id bigint, keys array<string>)`` claims, in ascending id order.

    Each claim must have at least one key and no duplicate keys.
    """
    claims_per_walk = claims_per_walk or MAX_CLAIMS_PER_SCAN
    # Deduplicate claims with identical keys, since only the earliest can win.
    pending_claims = materialize(claims.groupBy("keys").agg(expr("min(id) AS id")))
    winners = []

    def apply_winners(new_winners: DataFrame) -> tuple[DataFrame, int]:
        winners.append(materialize(new_winners))
        remaining = materialize(
            _exclude_conflicting_claims(pending_claims, winners[-1])
        )
        return remaining, remaining.count()

    pending_claims, pending_count = apply_winners(
        _select_uncontested_claims(pending_claims)
    )
    while pending_count > claims_per_walk:
        previous_count = pending_count
        pending_claims, pending_count = apply_winners(
            _select_uncontested_claims(pending_claims)
        )
        if pending_count > max(claims_per_walk, STALL_RATIO * previous_count):
            if "piece" not in pending_claims.columns:
                pending_claims = _with_component_id(pending_claims)
            pending_claims, pending_count = apply_winners(
                _resolve_components(
                    _earliest_claims_per_component(pending_claims, claims_per_walk)
                )
            )
    if pending_count:
        winners.append(
            _resolve_components(pending_claims.selectExpr("id", "keys", "0L AS piece"))
        )
    return reduce(DataFrame.unionByName, winners)


def _select_uncontested_claims(claims: DataFrame) -> DataFrame:
    claim_keys = claims.selectExpr("id", "size(keys) AS wanted", "explode(keys) AS key")
    earliest_per_key = claim_keys.groupBy("key").agg(
        expr("min(id) AS id"), expr("min_by(wanted, id) AS wanted")
    )
    candidates = earliest_per_key.groupBy("id", "wanted").agg(
        expr("collect_list(key) AS keys")
    )
    return candidates.filter("size(keys) = wanted").select("id", "keys")


def _exclude_conflicting_claims(claims: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the claims that share no key with a winner."""
    granted_keys = winners.selectExpr("explode(keys) AS key")
    conflicts = claims.selectExpr("id", "explode(keys) AS key").join(
        granted_keys, "key", "left_semi"
    )
    return claims.join(conflicts, "id", "left_anti")


def _with_component_id(claims: DataFrame) -> DataFrame:
    """Add ``piece``, the claim's connected component id. Components resolve independently."""
    claim_keys = claims.selectExpr("id", "explode(keys) AS key")
    earliest_per_key = claim_keys.groupBy("key").agg(expr("min(id) AS b"))
    edges = lookup_join(claim_keys, earliest_per_key, ["key"]).selectExpr(
        "id AS a", "b"
    )
    components = connected_components(edges).withColumnRenamed("node", "id")
    labelled = claims.join(components, "id", "left")
    return materialize(
        labelled.selectExpr("id", "keys", "coalesce(component, id) AS piece")
    )


def _earliest_claims_per_component(claims: DataFrame, limit: int) -> DataFrame:
    """Keep each component's first ``limit`` pending claims, deferring the rest to the next pass."""
    ranked = with_totals_before(claims, ["piece"], ["id"], earlier=("sum", "1"))
    return ranked.filter(f"earlier < {limit}")


def _resolve_components(claims: DataFrame) -> DataFrame:
    sorted_claims = claims.repartition("piece").sortWithinPartitions("piece", "id")
    return sorted_claims.mapInArrow(
        _grant_claims_in_order, "id bigint, keys array<string>"
    )


def _grant_claims_in_order(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_component, granted_keys = None, set()
    for batch in batches:
        winner_mask = []
        for component, keys in zip(
            batch["piece"].to_pylist(), batch["keys"].to_pylist(), strict=True
        ):
            if component != current_component:
                current_component, granted_keys = component, set()
            winner_mask.append(granted_keys.isdisjoint(keys))
            if winner_mask[-1]:
                granted_keys.update(keys)
        yield batch.select(["id", "keys"]).filter(pa.array(winner_mask, pa.bool_()))
