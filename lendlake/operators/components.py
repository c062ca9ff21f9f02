"""Connected components by randomised contraction.

Each pass merges every node into its minimum-hash neighbour, which removes a constant fraction of
the nodes regardless of topology. Long paths and high-degree nodes both need only O(log n) passes.
See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendlake.operators.joins import lookup_join
from lendlake.sources.folders import materialize

# At or below this edge count, finishing in a single task is cheaper than another distributed pass.
MAX_EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int | None = None
) -> DataFrame:
    """Return ``(node, component)`` for undirected edges ``(a, b)`` between bigint nodes.

    A component's id is its smallest node. Nodes that have only self-loops are excluded.
    """
    edges = _normalize_edges(edges)
    contractions = []
    while edges.count() > (
        MAX_EDGES_PER_TASK if edges_per_task is None else edges_per_task
    ):
        representatives = materialize(
            _min_hash_neighbours(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", representatives), "b", representatives
            )
        )

    labels = edges.coalesce(1).mapInArrow(
        _label_remaining_components, "node bigint, label bigint"
    )
    if not contractions:
        return labels.withColumnRenamed("label", "component")
    for representatives in reversed(contractions):
        labels = materialize(_relabel_nodes(representatives, "label", labels))
    component_ids = labels.groupBy("label").agg(expr("min(node) AS component"))
    return lookup_join(labels, component_ids, ["label"]).select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(normalized.distinct())


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the minimum-hash node among itself and its neighbours."""
    hash_structs = ", ".join(
        f"struct(xxhash64({endpoint}, {seed}) AS draw, {endpoint} AS id)"
        for endpoint in "ab"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({hash_structs}) AS best"
    )
    return candidates.groupBy("node").agg(expr("min(best).id AS label"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    label_lookup = labels.selectExpr(f"node AS {column}", "label AS _label")
    return lookup_join(df, label_lookup, [column]).selectExpr(
        f"* EXCEPT ({column}, _label)", f"coalesce(_label, {column}) AS {column}"
    )


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parent[max_root] = min_root
    nodes = list(parent)
    columns = [
        pa.array(nodes, pa.int64()),
        pa.array([find_root(node) for node in nodes], pa.int64()),
    ]
    yield pa.record_batch(columns, names=["node", "label"])
