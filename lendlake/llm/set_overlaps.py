"""Exact Jaccard similarity links between two blocks of sets, aggregated to one row per linked set."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lendlake.llm.arrays import Ragged, concat_ranges

LINKS_SCHEMA = "node bigint, links bigint, linked_to bigint"

# Elements shared by more than 1 / _DENSE_RATIO of all pairs are counted by a dense matrix product.
_DENSE_RATIO = 128


def links_of_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Compare each row's ``first`` block with its ``second``, or with itself if that is null.

    A block is a list of sets as ``(node, copies, shingles)``. Instead of pairs, the output has each
    linked set's count of linked rows and a representative of its connected component in the tile.
    """
    for batch in filter(len, batches):
        tiles = zip(batch["first"], batch["second"], strict=True)
        tile_links = [
            _find_links(first.values, second.values, threshold)
            for first, second in tiles
        ]
        columns = [np.concatenate(column) for column in zip(*tile_links, strict=True)]
        yield pa.record_batch(columns, ["node", "links", "linked_to"])


def _find_links(
    first: pa.StructArray, second: pa.StructArray | None, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    blocks = [first] if second is None else [first, second]
    left, right = (
        Ragged.from_arrow(block.field("shingles")) for block in (first, blocks[-1])
    )
    intersections = compute_intersection_sizes(left, right)
    adjacency = (
        intersections / (left.lengths[:, None] + right.lengths - intersections)
        >= threshold
    )
    src, dst = np.nonzero(np.triu(adjacency, 1) if second is None else adjacency)
    nodes, copies = (
        np.concatenate([block.field(name).to_numpy() for block in blocks])
        for name in ("node", "copies")
    )
    dst = dst + len(nodes) - len(right)
    link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    has_links = link_counts > 0
    return (
        nodes[has_links],
        link_counts[has_links].astype(np.int64),
        nodes[_connected_components(src, dst, len(nodes))][has_links],
    )


def compute_intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between two lists of sets."""
    elements, element_ids = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left_ids, right_ids = np.split(element_ids, [len(left.values)])
    right_counts = np.bincount(right_ids, minlength=len(elements))
    pair_counts = np.bincount(left_ids, minlength=len(elements)) * right_counts
    is_dense = pair_counts * _DENSE_RATIO > len(left) * len(right)
    dense_columns = np.cumsum(is_dense) - 1

    def build_incidence_matrix(sets: Ragged, ids: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(sets), is_dense.sum()), np.float32)
        matrix[sets.rows[is_dense[ids]], dense_columns[ids[is_dense[ids]]]] = 1
        return matrix

    dense_counts = (
        build_incidence_matrix(left, left_ids)
        @ build_incidence_matrix(right, right_ids).T
    )

    posting_lengths = np.where(is_dense, 0, right_counts)[left_ids]
    postings = right.rows[np.argsort(right_ids)]
    matched_rows = postings[
        concat_ranges(
            (np.cumsum(right_counts) - right_counts)[left_ids], posting_lengths
        )
    ]
    sparse_counts = np.bincount(
        np.repeat(left.rows, posting_lengths) * len(right) + matched_rows,
        minlength=dense_counts.size,
    )
    return dense_counts.astype(np.int64) + sparse_counts.reshape(dense_counts.shape)


def _connected_components(
    src: np.ndarray, dst: np.ndarray, n_vertices: int
) -> np.ndarray:
    """Label each vertex with the smallest vertex in its component, given edges ``(src, dst)``."""
    labels = np.arange(n_vertices)
    while (labels[src] != labels[dst]).any():
        endpoint_labels = np.sort([labels[src], labels[dst]], axis=0)
        np.minimum.at(labels, endpoint_labels[1], endpoint_labels[0])
        labels = labels[labels]
    return labels
