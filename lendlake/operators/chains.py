"""Resolve parent links to their roots by pointer jumping, in a logarithmic number of passes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendlake.sources.folders import materialize

# Each pass multiplies the distance covered by JUMPS_PER_PASS + 1.
JUMPS_PER_PASS = 3


def resolve_roots(links: DataFrame, *, cut_cycles: bool = False) -> DataFrame:
    """Resolve ``(node, parent)`` links, unique by node, to ``(node, root, hops, cyclic)``.

    A root is a parent that has no link of its own. A path that enters a cycle is ``cyclic`` and has
    null root and hops, unless ``cut_cycles`` makes the smallest node of each cycle its root.
    """
    resolved_paths, cyclic_paths = _run_pointer_jumping(links)
    acyclic_roots = resolved_paths.selectExpr(
        "node", "reached AS root", "hops", "false AS cyclic"
    )
    if cyclic_paths is None:
        return acyclic_roots
    if not cut_cycles:
        return acyclic_roots.unionByName(
            cyclic_paths.selectExpr(
                "node", "NULL AS root", "NULL AS hops", "true AS cyclic"
            )
        )
    cycle_roots = cyclic_paths.filter("node = least_seen").selectExpr(
        "node", "node AS root", "0L AS hops"
    )
    descendants, _ = _run_pointer_jumping(cyclic_paths.filter("node != least_seen"))
    resolved_cycles = cycle_roots.unionByName(
        descendants.selectExpr("node", "reached AS root", "hops")
    )
    return acyclic_roots.unionByName(resolved_cycles.selectExpr("*", "true AS cyclic"))


def _run_pointer_jumping(links: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the resolved paths and the cyclic ones (or None), with the smallest node each reaches.

    Resolved paths are not rewritten. When a pass resolves no path and finds no smaller node, the
    remaining paths are cyclic and have converged.
    """
    active_paths = links.selectExpr(
        "node",
        "parent",
        "parent AS reached",
        "1L AS hops",
        "parent AS least_seen",
        "false AS ended",
    )
    resolved_paths: list[DataFrame] = []
    while True:
        jump_table = reduce(
            DataFrame.unionByName, resolved_paths, active_paths
        ).selectExpr(
            "node AS reached", "struct(reached, hops, least_seen, ended) AS onward"
        )
        paths = active_paths.selectExpr("*", "least_seen AS least_before")
        # Many paths may reach one node. AQE splits the skewed partition, as neither side is grouped.
        for _ in range(JUMPS_PER_PASS):
            paths = paths.join(jump_table, "reached", "left").selectExpr(
                "node",
                "parent",
                "coalesce(onward.reached, reached) AS reached",
                "hops + coalesce(onward.hops, 0) AS hops",
                "least(least_seen, onward.least_seen) AS least_seen",
                "coalesce(onward.ended, true) AS ended",
                "least_before",
            )
        paths = materialize(paths)
        has_active, made_progress = paths.agg(
            expr("bool_or(NOT ended)"),
            expr("bool_or(ended OR least_seen < least_before)"),
        ).first()
        paths = paths.drop("least_before")
        resolved_paths.append(paths.filter("ended"))
        active_paths = paths.filter("NOT ended")
        if not (has_active and made_progress):
            return reduce(DataFrame.unionByName, resolved_paths), (
                active_paths if has_active else None
            )
