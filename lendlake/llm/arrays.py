"""Flat NumPy representations of text, for vectorized processing of document batches."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE, LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL = range(6)

_PUNCTUATION_CHARS = ".,;:?'\"()-‘’“”、。"
_MAX_BMP_CODE_POINT = 0xFFFF
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _classify_char(char: str) -> int:
    if char.isspace():
        return SPACE
    if char.isalpha() or unicodedata.category(char).startswith("M"):
        return UPPER if char.isupper() else LOWER
    if char.isdigit():
        return DIGIT
    return PUNCTUATION if char in _PUNCTUATION_CHARS else SYMBOL


_BMP_CHARS = [chr(code) for code in range(_MAX_BMP_CODE_POINT + 1)]
_CHAR_CLASS_TABLE = np.array([_classify_char(char) for char in _BMP_CHARS], np.uint8)
_LOWERCASE_TABLE = np.array([ord(char.lower()[0]) for char in _BMP_CHARS], np.uint16)


@dataclass(frozen=True)
class Ragged:
    """A ragged array of flat values and offsets: row i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def between(self, start: int, stop: int) -> "Ragged":
        """Slice the rows from ``start`` (inclusive) to ``stop`` (exclusive)."""
        bounds = self.bounds[start : stop + 1]
        return Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def count_coverage(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Count the intervals [start, end) that cover each position below ``length``."""
    n_starts, n_ends = (
        np.bincount(edges, minlength=length + 1) for edges in (starts, ends)
    )
    return np.cumsum(n_starts - n_ends)[:length]


def find_covered_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_coverage: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the maximal spans covered by at least ``min_coverage`` intervals of the same group.

    Returns their group ids, starts and ends. Group ids and endpoints must be in [0, 2 ** 31 - 1].
    """
    packed_edges = np.tile(group_ids.astype(np.int64), 2) << 32 | np.concatenate(
        [starts, ends]
    )
    edges, inverse = np.unique(packed_edges, return_inverse=True)
    start_idx, end_idx = runs(
        count_coverage(*np.split(inverse, 2), len(edges)) >= min_coverage
    )
    return (
        edges[start_idx] >> 32,
        edges[start_idx].astype(np.int32),
        edges[end_idx].astype(np.int32),
    )


def to_code_points(texts: list[str]) -> Ragged:
    """Convert each text to code points, appending a newline as a separator."""
    joined = "\n".join([*texts, ""]).encode("utf-32-le")
    return Ragged.of_lengths(
        np.frombuffer(joined, np.uint32), [len(text) + 1 for text in texts]
    )


def classify_code_points(codes: np.ndarray) -> np.ndarray:
    """Classify each code point. Caseless letters are LOWER; anything above U+FFFF is SYMBOL."""
    return _CHAR_CLASS_TABLE.take(codes, mode="clip")


def lowercase_code_points(codes: np.ndarray) -> np.ndarray:
    return np.where(
        codes > _MAX_BMP_CODE_POINT, codes, _LOWERCASE_TABLE.take(codes, mode="clip")
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values using the SplitMix64 finalizer."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.int64)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit rolling hash of each ``values[start:end]``, in constant time per span."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values.astype(np.uint64) * _powers(_BASE, len(values)), out=prefix_sums[1:]
    )
    hashes = (prefix_sums[ends] - prefix_sums[starts]) * _powers(
        _BASE_INVERSE, len(prefix_sums)
    )[starts]
    return mix64(hashes + ((ends - starts).astype(np.uint64) << 32))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


@dataclass(frozen=True)
class Words:
    """Hashes and offsets of the lowercased, whitespace-delimited words in a batch of texts."""

    hashes: Ragged
    starts: Ragged
    ends: Ragged

    @classmethod
    def of(cls, texts: list[str]) -> "Words":
        return cls.of_code_points(to_code_points(texts))

    @classmethod
    def of_code_points(cls, chars: Ragged) -> "Words":
        starts, ends = runs(classify_code_points(chars.values) != SPACE)
        bounds = np.searchsorted(starts, chars.bounds)
        offsets = np.repeat(chars.bounds[:-1], np.diff(bounds))
        hashes = hash_spans(lowercase_code_points(chars.values), starts, ends)
        return cls(
            *(
                Ragged(array, bounds)
                for array in (hashes, starts - offsets, ends - offsets)
            )
        )

    def shingles(self, width: int) -> Ragged:
        """Hash every shingle of ``width`` words. A shorter non-empty text yields one shingle."""
        n_words = self.hashes.lengths
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        starts = concat_ranges(self.hashes.bounds[:-1], n_shingles)
        ends = starts + np.repeat(np.minimum(n_words, width), n_shingles)
        return Ragged.of_lengths(
            hash_spans(self.hashes.values, starts, ends), n_shingles
        )
