"""Split large groups of sets by prefix filtering, without separating any similar pair.

Pages built from the same template share MinHash values without being near duplicates. When elements
are sorted by ascending global frequency, the first element shared by two similar sets falls in a
short prefix of both, and in an even shorter prefix of the smaller set (Xiao, Wang, Lin and Yu,
WWW 2008). Template n-grams are frequent and sort last, so they do not link pages.

Sets that contain an element are linked to a single hub set rather than pairwise, so the cost is
linear in the total size of the sets.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from lendlake.operators.components import connected_components
from lendlake.operators.joins import lookup_join
from lendlake.sources.folders import materialize, drop_scratch_tables

_EPSILON = 1e-9


def split_crowds(
    members: DataFrame,
    sets_of: Callable[[DataFrame], DataFrame],
    threshold: float,
    crowd: int,
) -> DataFrame:
    """Split each ``branch`` with more than ``crowd`` members into one branch per candidate group.

    ``sets_of`` maps a DataFrame with a ``node`` column to ``(node, shingles)``. Members of these
    branches that have no candidate group are dropped, since no other member can be similar to them.
    """
    dense_branches = materialize(
        members.groupBy("branch").count().filter(f"count > {crowd}").drop("count")
    )
    if dense_branches.isEmpty():
        drop_scratch_tables(dense_branches)
        return members
    dense_members, other_members = (
        lookup_join(members, dense_branches, ["branch"], how)
        for how in ("left_semi", "left_anti")
    )
    regrouped = dense_members.join(
        build_candidate_groups(sets_of(dense_members), threshold), "node"
    )
    regrouped = regrouped.withColumn("branch", xxhash64("branch", "family")).drop(
        "family"
    )
    return materialize(other_members.unionByName(regrouped))


def build_candidate_groups(sets: DataFrame, threshold: float) -> DataFrame:
    """Group ``(node, shingles)`` sets and return a materialized ``(node, family)`` table.

    Two sets whose Jaccard similarity is at least ``threshold`` always share a ``family`` (candidate
    group id). Singleton groups and empty sets are omitted.
    """
    elements = sets.selectExpr("node", "size(shingles) AS size", "shingles")
    elements = elements.selectExpr("node", "size", "explode_outer(shingles) AS shingle")
    counts = materialize(elements.groupBy("shingle").count().filter("count > 1"))
    # Upper bound on the shared fraction of a set, if this is the first element it shares.
    max_overlap = "row_number() OVER (PARTITION BY node ORDER BY count DESC, shingle) / size AS rest"
    ranked = lookup_join(elements, counts, ["shingle"], "inner").selectExpr(
        "node", "shingle", max_overlap
    )
    prefixes = materialize(ranked.filter(col("rest") >= threshold - _EPSILON))

    in_index_prefix = col("rest") >= 2 * threshold / (1 + threshold) - _EPSILON
    hubs = (
        prefixes.filter(in_index_prefix)
        .groupBy("shingle")
        .agg(F.min("node").alias("b"))
    )
    edges = lookup_join(prefixes, hubs, ["shingle"], "inner").selectExpr(
        "node AS a", "b"
    )
    candidate_groups = materialize(connected_components(edges).toDF("node", "family"))
    drop_scratch_tables(counts, prefixes)
    return candidate_groups
