"""Compact windows: the passages of a text, grouped by their min-hash.

In the Cartesian tree of a text's token hashes, the root is the minimum hash and the ranges to its
left and right form the subtrees. Every passage that lies within a node's subtree and contains the
node has that node's hash as its min-hash, so one triple represents them all. Only about 2n / t
subtrees are wide enough for a passage of t tokens. See Peng, Wang and Deng, "Near-duplicate
sequence search at scale for large language model memorization evaluation" (SIGMOD 2023).
"""

from dataclasses import dataclass

import numpy as np

from lendlake.llm.arrays import Ragged, concat_ranges

_POSITION_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class CompactWindows:
    """Cartesian tree nodes: in row ``rows``, the minimum of [lefts, rights) is at ``centres``.

    ``ties`` is the position of the next equal hash in the subtree, or ``rights`` if there is none.
    """

    rows: np.ndarray
    lefts: np.ndarray
    centres: np.ndarray
    rights: np.ndarray
    ties: np.ndarray

    def passage_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's half-open range of start positions for ``width``-token passages."""
        first_start = np.maximum(self.lefts, self.centres - width + 1)
        return first_start, np.minimum(self.centres, self.rights - width) + 1


def build_compact_windows(
    hashes: Ragged, width: int, reach: int | None = None
) -> CompactWindows:
    """Return, in order, each row's Cartesian tree nodes whose subtrees span at least ``width``.

    Hashes are compared by their upper 32 bits, and on ties the leftmost is the ancestor. Nodes are
    derived from a sparse table of range minima, because recursion depth would be linear in the
    length of a repetitive text. If ``reach`` is set, subtrees are extended only that far (or
    slightly further) on each side, which keeps the table size linear in the text length.
    """
    keys = hashes.values & ~_POSITION_MASK | np.arange(len(hashes.values))
    minima = [keys]
    while 1 << len(minima) <= max(width, reach or hashes.lengths.max(initial=0)):
        half = 1 << len(minima) - 1
        minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))

    # A subtree is wide enough iff its root is the minimum of some ``width`` consecutive hashes.
    starts = concat_ranges(
        hashes.bounds[:-1], np.maximum(hashes.lengths - width + 1, 0)
    )
    level = width.bit_length() - 1
    roots = (
        np.minimum(minima[level][starts], minima[level][starts + width - (1 << level)])
        & _POSITION_MASK
    )
    centres = roots[np.diff(roots, prepend=-1) != 0]

    rows = np.searchsorted(hashes.bounds, centres, "right") - 1
    row_starts = hashes.bounds[rows]
    row_ends = hashes.bounds[rows + 1]
    centre_keys = keys[centres]
    lefts, rights, ties = centres.copy(), centres + 1, centres + 1
    for level in reversed(range(len(minima))):
        step, range_min = 1 << level, minima[level]
        lefts -= step * (
            (lefts - step >= row_starts)
            & (range_min.take(lefts - step, mode="clip") > centre_keys)
        )
        for ends, threshold in (
            (rights, centre_keys),
            (ties, centre_keys | _POSITION_MASK),
        ):
            ends += step * (
                (ends + step <= row_ends)
                & (range_min.take(ends, mode="clip") > threshold)
            )
    return CompactWindows(
        rows, *(offsets - row_starts for offsets in (lefts, centres, rights, ties))
    )
