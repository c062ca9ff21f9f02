"""Self-join documents on the Jaccard similarity of their shingle (word n-gram) sets.

1. Documents with identical shingles are collapsed into one weighted node.
2. An LSH forest groups similar nodes into branches. Dense branches are split on their members'
   rarest shingles, with no loss of recall. Each node uses its most central candidate as its pivot.
3. Each pivot's nodes are divided into two cells. The core cell holds those within half the allowed
   Jaccard distance of the pivot. By the triangle inequality they are all linked, so their links are
   counted without comparison. The other cell holds the remaining nodes.
4. Cells are split into size-bounded blocks, and blocks of cells that share a branch are compared
   exactly. Two nodes share at most one tile (block pair), however many trees they collide in.
5. Tiles emit link counts and spanning edges rather than all pairs. The connected components of
   those edges are the clusters.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from lendlake.functions.sql import exprs
from lendlake.llm.arrays import Words
from lendlake.llm.batches import apply_text_udf, to_struct_array
from lendlake.llm.corpus import POSITION_EXPR, Corpus, broadcast_if_small
from lendlake.llm.families import split_crowds
from lendlake.llm.lsh_forest import LABELS_SCHEMA, LshForest
from lendlake.llm.set_overlaps import LINKS_SCHEMA, links_of_tiles
from lendlake.operators.components import connected_components
from lendlake.operators.joins import lookup_join
from lendlake.sources.folders import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TARGET_RECALL = 0.999
# Approximate number of shingles per block (1 MB). Each set adds a fixed overhead to its size,
# which also bounds the number of sets per block.
BLOCK_SHINGLES = 1 << 17
_SET_OVERHEAD = 256
# For up to about one block of sets, all-pairs comparison is cheaper than prefix filtering.
DENSE_GROUP_SIZE = 128
# Identify equal sets by a 128-bit fingerprint; 64 bits would collide across billions of documents.
_FINGERPRINT = "struct(checksum, xxhash64(labels) AS sketch) AS fingerprint"


def jaccard_join(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, n_links, kept)`` for every row.

    Two rows are linked if the Jaccard similarity of their sets of ``shingle_words`` consecutive
    words is at least ``threshold``. Text is split on whitespace and lowercased. Every link is
    verified, and is found with a probability of at least ``target_recall``. Each connected component
    is a cluster; its ``class_id`` is its smallest document id, and that document is kept.

    A text with fewer words is a single shingle. Null, empty and blank texts are linked only to each
    other. Duplicate rows are linked and get the same result. Null ids sort last. Texts are never
    truncated, other columns are ignored, and empty input gives empty output. See
    :func:`cluster_documents` for the options.
    """
    corpus = Corpus(docs, id_column, text_column)
    return cluster_documents(corpus, count_links=True, **options).drop("key")


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Return one unchanged row for each cluster found by :func:`jaccard_join`."""
    corpus = Corpus(docs, id_column, text_column)
    return corpus.once_each(cluster_documents(corpus, count_links=False, **options))


def cluster_documents(
    corpus: Corpus,
    count_links: bool,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    target_recall: float = TARGET_RECALL,
    forest: LshForest = LshForest(),
    block_shingles: int = BLOCK_SHINGLES,
    crowd: int = DENSE_GROUP_SIZE,
) -> DataFrame:
    """Return the :func:`jaccard_join` result plus ``key``; ``n_links`` requires ``count_links``.

    Skipping link counts is cheaper: every node linked to a pivot goes in its core cell, which needs
    no internal comparisons.
    """
    signature_fn = partial(_signatures, width=shingle_words, forest=forest)
    signature = apply_text_udf(
        signature_fn, f"struct<checksum: bigint, labels: {LABELS_SCHEMA}>", col("text")
    )
    rows = (
        corpus.texts()
        .withColumn("signature", signature)
        .select("key", "doc_id", "signature.*")
    )
    rows = materialize(rows.selectExpr("key", "doc_id", "labels", _FINGERPRINT))
    groups = rows.groupBy("fingerprint").agg(
        expr("count(*) AS copies"),
        expr(f"min(struct({POSITION_EXPR}, key, doc_id)) AS first"),
        expr("any_value(labels) AS labels"),
    )
    nodes = materialize(groups.withColumn("node", col("first.key")))

    def load_shingle_sets(candidates: DataFrame) -> DataFrame:
        texts = corpus.texts_of(candidates.selectExpr("node AS key"))
        return texts.select(col("key").alias("node"), _shingles(shingle_words))

    split_fn = partial(
        split_crowds, sets_of=load_shingle_sets, threshold=threshold, crowd=crowd
    )
    meetings = materialize(forest.meetings(nodes, threshold, target_recall, split_fn))
    sets = _build_shingle_sets(corpus, nodes, meetings, shingle_words)
    members = materialize(
        _assign_cells(sets, (1 + threshold) / 2 if count_links else threshold)
    )
    # Core and single-node cells are marked as settled: they need no internal comparisons.
    cells = members.groupBy("cell").agg(
        expr("sum(copies) AS cell_copies"),
        expr("count(*) = 1 OR any(core) AS settled"),
        expr(f"ceil(sum(size + {_SET_OVERHEAD}) / {block_shingles}) AS blocks"),
    )
    members = lookup_join(members, broadcast_if_small(materialize(cells)), ["cell"])

    tiles = _tiles(members, meetings)
    tile_links = tiles.mapInArrow(
        partial(links_of_tiles, threshold=threshold), LINKS_SCHEMA
    )
    core_links = members.filter("core").selectExpr(
        "node", "cell_copies - copies", "pivot"
    )
    clusters = _build_clusters(nodes, materialize(tile_links.union(core_links)))
    assignments = lookup_join(rows, clusters, ["fingerprint"]).selectExpr(
        "key",
        "doc_id",
        "first.doc_id AS class_id",
        "class_size",
        "n_links",
        "key = first.key AS kept",
    )
    return assignments if count_links else assignments.drop("n_links")


def _signatures(texts: list[str], width: int, forest: LshForest) -> pa.Array:
    """Compute each text's LSH labels and checksum (the sum of its 64-bit shingle hashes)."""
    shingles = Words.of(texts).shingles(width)
    prefix_sums = np.concatenate([[0], np.cumsum(shingles.values)])
    return to_struct_array(
        checksum=np.diff(prefix_sums[shingles.bounds]), labels=forest.labels(shingles)
    )


def _shingles(width: int) -> Column:
    """Return a column with the distinct shingle hashes of ``text``."""

    def compute_distinct_shingles(texts: list[str]) -> pa.Array:
        shingles = Words.of(texts).shingles(width)
        sorted_shingles = (np.sort(shingles[row]) for row in range(len(texts)))
        sets = [row[np.diff(row, prepend=~row[:1]) != 0] for row in sorted_shingles]
        return pa.array(sets, pa.list_(pa.int64()))

    return apply_text_udf(
        compute_distinct_shingles, "array<bigint>", col("text")
    ).alias("shingles")


def _build_shingle_sets(
    corpus: Corpus, nodes: DataFrame, meetings: DataFrame, width: int
) -> DataFrame:
    """Return ``(node, copies, pivot, shingles)`` for nodes that share a branch with another."""
    pivots = meetings.groupBy("node").agg(expr("max(leader).node AS pivot"))
    candidates = materialize(
        pivots.join(nodes, "node").select("node", "copies", "pivot", "first.key")
    )
    texts = corpus.texts_of(candidates).join(broadcast_if_small(candidates), "key")
    return materialize(texts.select("node", "copies", "pivot", _shingles(width)))


def _assign_cells(sets: DataFrame, core_similarity: float) -> DataFrame:
    """Add each set's ``size``, ``cell`` and a ``core`` flag for sets in their pivot's core cell."""
    pivots = sets.join(sets.selectExpr("pivot AS node").distinct(), "node", "left_semi")
    pivot_sets = pivots.selectExpr("node AS pivot", "shingles AS centre")
    overlaps = lookup_join(sets, pivot_sets, ["pivot"]).selectExpr(
        "*",
        "size(shingles) AS size",
        "size(array_intersect(shingles, centre)) AS shared",
    )
    is_core = expr("shared / (size + size(centre) - shared)") >= core_similarity
    assigned = overlaps.withColumn("core", is_core).withColumn(
        "cell", xxhash64("pivot", "core")
    )
    return assigned.drop("centre", "shared")


def _tiles(members: DataFrame, meetings: DataFrame) -> DataFrame:
    """Return block pairs ``(first, second)`` to compare; ``second`` is null for self-pairs."""
    branch_cells = meetings.join(
        members.select("node", "cell", "settled", "blocks"), "node"
    )
    branch_cells = materialize(
        branch_cells.select("branch", "cell", "settled", "blocks").distinct()
    )
    other_cells = branch_cells.selectExpr(
        "branch", "cell AS other_cell", "blocks AS other_blocks"
    )
    other_parts_expr = "sequence(IF(cell = other_cell, part, 0), other_blocks - 1)"
    block_pairs = (
        branch_cells.join(other_cells, "branch")
        .filter("cell < other_cell OR cell = other_cell AND NOT settled")
        .drop("branch")
        .distinct()
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS part")
        .hint("rebalance")
        .selectExpr("*", f"explode({other_parts_expr}) AS other")
        .selectExpr(
            "xxhash64(cell, part) AS block",
            "xxhash64(other_cell, other) AS other_block",
        )
    )
    blocks = materialize(
        members.groupBy(expr("xxhash64(cell, pmod(node, blocks)) AS block")).agg(
            expr("collect_list(struct(node, copies, shingles)) AS sets")
        )
    )
    tiles = block_pairs.join(blocks.toDF("block", "first"), "block")
    tiles = tiles.join(blocks.toDF("other_block", "second"), "other_block")
    return tiles.selectExpr("first", "IF(block = other_block, NULL, second) AS second")


def _build_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(fingerprint, n_links, first, class_size)``, with the cluster's ``first`` document."""
    components = connected_components(links.selectExpr("node AS a", "linked_to AS b"))
    node_attrs = nodes.select("node", "fingerprint", "copies", "first")
    for extra_attrs in (links.select("node", "links"), components):
        node_attrs = node_attrs.unionByName(extra_attrs, allowMissingColumns=True)
    labelled = materialize(
        node_attrs.groupBy("node").agg(
            expr("max(fingerprint) AS fingerprint"),
            expr("max(copies) AS copies"),
            expr("max(first) AS first"),
            expr("coalesce(sum(links), 0) + max(copies) - 1 AS n_links"),
            expr("coalesce(max(component), node) AS component"),
        )
    )
    clusters = labelled.groupBy("component").agg(
        *exprs("min(first) AS first", "sum(copies) AS class_size")
    )
    return lookup_join(labelled.drop("first"), clusters, ["component"])
