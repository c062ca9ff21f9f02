"""Represent texts as bags of hashed character n-grams (subwords).

Words are lowercased alphanumeric runs, padded with a space on each side. Bags are stored as two
sparse matrices, text-by-word and word-by-n-gram, so each word's n-grams are computed only once.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from lendlake.llm.arrays import (
    DIGIT,
    LOWER,
    Ragged,
    to_code_points,
    classify_code_points,
    lowercase_code_points,
    concat_ranges,
    runs,
    hash_spans,
)

SHORTEST_NGRAM, LONGEST_NGRAM = 3, 6
_BUCKET_BITS = 20
NUM_BUCKETS = 1 << _BUCKET_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
# Pad every bag with this many zero vectors so a single n-gram cannot dominate a short text.
_PADDING = 1500
# Scale means to this many n-grams (about one page) to keep the vectors near unit magnitude.
_SCALE = 3000
# Repeats of a word at most this many words apart form one burst, whose count is log-scaled.
# Otherwise a harmless word repeated many times would outweigh a real insult.
_BURST_GAP = 6


@dataclass(frozen=True)
class Bags:
    """Sparse n-gram bags. Each n-gram of word ``words.values[i]`` has weight ``shares[i]``."""

    words: Ragged
    shares: np.ndarray
    spellings: Ragged

    @classmethod
    def of(cls, text_batches: Iterable[list[str]]) -> "Bags":
        """Build bags from one or more batches, holding only one at a time as code points."""
        hashes, word_chars, words, burst_sizes = zip(
            *map(_extract_bursts, text_batches), strict=True
        )
        _, first_indices, vocab_ids = np.unique(np.concatenate(hashes), True, True)
        batch_offsets = np.cumsum([0, *map(len, hashes[:-1])])
        word_buckets = _get_ngram_buckets(_joined(word_chars), first_indices)
        bursts = _joined(words)
        word_ids = vocab_ids[
            bursts.values + np.repeat(batch_offsets, list(map(len, burst_sizes)))
        ]
        rows = bursts.rows
        counts = np.concatenate(burst_sizes)
        bag_sizes = _PADDING + np.bincount(
            rows, counts * word_buckets.lengths[word_ids], len(bursts)
        )
        weights = _SCALE * (1 + np.log(counts)) / bag_sizes[rows]
        return cls(
            Ragged(word_ids, bursts.bounds), weights.astype(np.float32), word_buckets
        )

    def buckets_of(self, row: int) -> np.ndarray:
        starts, ends = (
            self.spellings.bounds[self.words[row] + offset] for offset in (0, 1)
        )
        return self.spellings.values[concat_ranges(starts, ends - starts)]

    def renumbered(self) -> tuple[np.ndarray, "Bags"]:
        """Return the bucket IDs in use, and the bags reindexed by position in that array."""
        is_used = np.bincount(self.spellings.values, minlength=1) > 0
        dense_indices = Ragged(
            (np.cumsum(is_used) - 1)[self.spellings.values], self.spellings.bounds
        )
        return np.flatnonzero(is_used).astype(np.int32), replace(
            self, spellings=dense_indices
        )

    @cached_property
    def _rows(self) -> np.ndarray:
        return self.words.rows

    def means(self, per_bucket: np.ndarray) -> np.ndarray:
        """Return the weighted mean of the per-bucket values for each text."""
        per_ngram = per_bucket.take(self.spellings.values)
        per_word = np.add.reduceat(per_ngram, self.spellings.bounds[:-1])
        terms = self.shares * per_word.take(self.words.values)
        return np.bincount(self._rows, terms, len(self.words))

    def totals(self, per_text: np.ndarray, num_buckets: int) -> np.ndarray:
        """Sum the weighted per-text values by bucket. This is the transpose of :meth:`means`."""
        terms = self.shares * per_text.take(self._rows)
        per_word = np.bincount(self.words.values, terms, len(self.spellings))
        return np.bincount(
            self.spellings.values, per_word.repeat(self.spellings.lengths), num_buckets
        )


def _extract_bursts(texts: list[str]) -> tuple[np.ndarray, Ragged, Ragged, np.ndarray]:
    """Return the distinct words' hashes and characters, and each text's burst word IDs and sizes."""
    chars = to_code_points(texts)
    char_classes = classify_code_points(chars.values)
    in_word = (char_classes >= LOWER) & (char_classes <= DIGIT)
    codes = np.where(in_word, lowercase_code_points(chars.values), ord(" ")).astype(
        np.uint32
    )
    starts, ends = runs(in_word)
    hashes = hash_spans(codes, starts, ends)
    rows = np.searchsorted(chars.bounds, starts, "right") - 1

    order = np.argsort(hashes, kind="stable")
    is_new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
    gaps = np.diff(order + _BURST_GAP * rows[order], prepend=0)
    burst_starts = np.flatnonzero(is_new | (gaps > _BURST_GAP))
    word_ids, sizes = np.zeros((2, len(order)), np.int64)
    word_ids[order], sizes[order[burst_starts]] = np.cumsum(is_new) - 1, np.diff(
        burst_starts, append=len(order)
    )
    first_indices = order[is_new]
    is_burst_start = sizes > 0
    # Index -1, just before the first text, wraps around to the separator after the last text.
    lengths = (ends - starts)[first_indices] + 2
    word_chars = Ragged.of_lengths(
        codes[concat_ranges(starts[first_indices] - 1, lengths)], lengths
    )
    words = Ragged.of_lengths(
        word_ids[is_burst_start],
        np.bincount(rows[is_burst_start], minlength=len(texts)),
    )
    return hashes[first_indices], word_chars, words, sizes[is_burst_start]


def _joined(parts: Iterable[Ragged]) -> Ragged:
    values, lengths = zip(*((part.values, part.lengths) for part in parts), strict=True)
    return Ragged.of_lengths(np.concatenate(values), np.concatenate(lengths))


def _get_ngram_buckets(word_chars: Ragged, word_indices: np.ndarray) -> Ragged:
    """Hash the n-grams of each selected word to bucket IDs."""
    lengths = word_chars.lengths[word_indices]
    ngram_sizes = np.arange(SHORTEST_NGRAM, LONGEST_NGRAM + 1)
    positions = concat_ranges(word_chars.bounds[word_indices], lengths)
    codes = np.pad(word_chars.values[positions], (0, LONGEST_NGRAM))
    hashes = np.zeros(len(positions), np.uint32)
    buckets = []
    for offset in range(LONGEST_NGRAM):
        hashes = (
            (hashes ^ (hashes >> 15)) + codes[offset:][: len(positions)]
        ) * _MULTIPLIER
        buckets.append(hashes >> (32 - _BUCKET_BITS))
    in_bounds = (np.repeat(word_chars.bounds[word_indices + 1], lengths) - positions)[
        :, None
    ] >= ngram_sizes
    counts = np.maximum(lengths[:, None] - ngram_sizes + 1, 0).sum(axis=1)
    return Ragged.of_lengths(
        np.column_stack(buckets[SHORTEST_NGRAM - 1 :])[in_bounds], counts
    )
