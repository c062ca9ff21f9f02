"""Remove passages that are exact or near duplicates of an earlier passage in the corpus.

1. For each of several hash functions, compact windows group a text's passages by min-hash.
2. A window whose min-hash occurs elsewhere is matched only with the first occurrence.
3. Each match is an interval of passages. Where enough matches overlap and agree on the source and
   offset, the passages are verified against that source by exact Jaccard similarity.
4. The first occurrence may be in a text that contains only a fragment of the passage, and a
   min-hash that occurs twice in a passage does not determine an offset. Passages dominated by such
   min-hashes that match no source are therefore compared with each other by a hash of their full
   content. This guarantees that no exact duplicate is missed.
5. The first occurrence may also mask the source of a near duplicate. A passage that shares enough
   min-hashes but is still unmatched is therefore searched for among all earlier passages that share
   enough; see :mod:`lendlake.llm.passage_search`.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, inline, lit

from lendlake.llm.arrays import (
    Ragged,
    Words,
    count_coverage,
    concat_ranges,
    runs,
    mix64,
    hash_spans,
)
from lendlake.llm.batches import (
    SMALL_BATCH_CONFIG,
    apply_text_udf,
    to_struct_array,
    remove_spans,
)
from lendlake.llm.compact_windows import build_compact_windows
from lendlake.llm.corpus import POSITION_EXPR, Corpus, array_or_empty
from lendlake.llm.intervals import merge_intervals
from lendlake.llm.passage_search import EXCERPT_SCHEMA, REQUEST_SCHEMA, search_sources
from lendlake.llm.window_votes import find_candidate_spans
from lendlake.operators.joins import lookup_join
from lendlake.operators.ordered import with_totals_before
from lendlake.session import falling_back_to
from lendlake.sources.folders import materialize, drop_scratch_tables

# Number of passages verified per batch.
_VERIFY_BATCH_SIZE = 1024
# Longer runs of passages are split into several excerpts to keep rows small.
_PASSAGES_PER_EXCERPT = 512
# Every step materializes its output, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_VERIFICATION_SCHEMA = (
    "struct<repeats: array<struct<start: int, end: int, source_id: bigint>>, "
    "unexplained: array<struct<content: bigint, check: bigint, start: int, end: int>>, "
    "echoes: array<struct<start: int, end: int>>, "
    f"excerpts: array<{EXCERPT_SCHEMA}>, requests: array<{REQUEST_SCHEMA}>>"
)


@dataclass(frozen=True)
class Passages:
    """Parameters and matching logic for detecting duplicate passages.

    A passage is ``words`` consecutive words, represented as a set of shingles of ``shingle_words``
    words. It duplicates a source if their Jaccard similarity is at least ``threshold`` and the
    source contains its first and last shingles, which avoids removing unshared words at its edges.
    Passages are candidates if at least ``votes`` of their ``hashes`` min-hashes match.
    """

    words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 4
    votes: int = 2

    def __post_init__(self):
        if not (0 < self.shingle_words < self.words and 0 < self.votes <= self.hashes):
            raise ValueError(
                f"{self} needs passages of several n-grams, and votes among the hashes"
            )

    @property
    def width(self) -> int:
        """Number of shingles in a passage."""
        return self.words - self.shingle_words + 1

    @property
    def slack(self) -> int:
        """Maximum misalignment between a passage's edge and its source, to allow for deleted words."""
        return self.shingle_words

    @property
    def reach(self) -> int:
        """Number of shingles in a passage, including the slack at both ends."""
        return self.width + 2 * self.slack

    def windows(self, texts: list[str]) -> np.ndarray:
        """Return one column per window: text index, min-hash, its position, and passage start range.

        Passages that contain their min-hash more than once go in windows with position -1. Adjacent
        ones are merged; otherwise a text that repeats one word would produce a window per word.
        """
        shingles = Words.of(texts).shingles(self.shingle_words)
        chunks = []
        for seed in range(self.hashes):
            hashes = Ragged(mix64(shingles.values + seed), shingles.bounds)
            windows = build_compact_windows(hashes, self.width, reach=self.width)
            minhashes = hashes.values[hashes.bounds[windows.rows] + windows.centres]
            starts, ends = windows.passage_starts(self.width)
            tie_starts = np.clip(windows.ties - self.width + 1, starts, ends)
            untied = np.array(
                [windows.rows, minhashes, windows.centres, starts, tie_starts]
            )
            tied = np.array(
                [windows.rows, minhashes, np.full(len(ends), -1), tie_starts, ends]
            )
            chunks += [
                untied[:, starts < tie_starts],
                _joined(tied[:, tie_starts < ends]),
            ]
        all_windows = np.concatenate(chunks, axis=1)
        return all_windows[:, np.argsort(all_windows[0], kind="stable")]

    def minhashes(self, texts: list[str]) -> pa.Array:
        """Return the min-hashes of each text's windows."""
        rows, minhashes, *_ = self.windows(texts)
        return Ragged.of_lengths(
            minhashes, np.bincount(rows, minlength=len(texts))
        ).to_arrow()

    def padded_shingles(self, texts: list[str]) -> pa.Array:
        """Return each text's shingles, zero-padded so that any passage alignment stays in bounds."""
        padded, _ = self._padded(Words.of(texts).shingles(self.shingle_words))
        return padded.to_arrow()

    def _padded(self, shingles: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return the zero-padded shingles and the position of each shingle in the padded array."""
        pad_width = self.width + self.slack
        padded = np.zeros(
            len(shingles.values) + 2 * pad_width * len(shingles), np.int64
        )
        positions = np.arange(len(shingles.values)) + pad_width * (
            2 * shingles.rows + 1
        )
        padded[positions] = shingles.values
        return Ragged.of_lengths(padded, shingles.lengths + 2 * pad_width), positions

    def repeated(
        self, candidate: np.ndarray, source: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return whether each passage in ``candidate`` duplicates the aligned one in ``source``.

        ``offsets`` gives the start of each passage, including its ``slack``, in both shingle arrays.
        """
        cum_mismatches = np.concatenate([[0], np.cumsum(candidate != source)])[
            self.slack :
        ]
        is_duplicate = cum_mismatches[offsets + self.width] == cum_mismatches[offsets]
        inexact_indices = np.flatnonzero(~is_duplicate)
        for batch_start in range(0, len(inexact_indices), _VERIFY_BATCH_SIZE):
            batch = inexact_indices[batch_start : batch_start + _VERIFY_BATCH_SIZE]
            for edge in (self.slack, self.slack + self.width - 1):
                edge_matches = (
                    candidate[offsets[batch] + edge] == source[offsets[batch] + edge]
                )
                misaligned = offsets[batch[~edge_matches]]
                source_windows = sliding_window_view(source, self.reach)[misaligned]
                edge_matches[~edge_matches] = (
                    source_windows == candidate[misaligned + edge, None]
                ).any(axis=1)
                batch = batch[edge_matches]
            starts = offsets[batch] + self.slack
            left, right = (
                sliding_window_view(side, self.width)[starts]
                for side in (candidate, source)
            )
            union_sizes = _count_distinct(np.hstack([left, right]))
            is_duplicate[batch] = (
                _count_distinct(left) + _count_distinct(right) - union_sizes
            ) / union_sizes >= self.threshold
        return is_duplicate

    def _verified(
        self, shingles: Ragged, starts: np.ndarray, source: Ragged
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Verify the candidate spans beginning at ``starts`` against their source shingles.

        Returns the span index, start and end of each run of duplicates, and a mask of the passages
        identical to their source, including slack. Those are redundant as sources for other passages.
        """
        padded, positions = self._padded(shingles)
        candidate = padded.values[
            concat_ranges(positions[starts] - self.slack, source.lengths)
        ]
        counts = source.lengths - self.reach + 1
        offsets = concat_ranges(source.bounds[:-1], counts)
        is_duplicate = np.zeros(len(candidate), bool)
        is_exact = np.zeros(len(positions), bool)
        is_duplicate[offsets] = self.repeated(candidate, source.values, offsets)
        cum_mismatches = np.concatenate(
            [[0], np.cumsum((candidate != source.values) & (candidate != 0))]
        )
        is_exact[
            concat_ranges(starts, counts)[
                cum_mismatches[offsets + self.reach] == cum_mismatches[offsets]
            ]
        ] = True
        run_starts, run_ends = runs(is_duplicate)
        span_indices = np.searchsorted(source.bounds, run_starts, "right") - 1
        shifts = starts[span_indices] - source.bounds[span_indices]
        return span_indices, run_starts + shifts, run_ends + shifts, is_exact

    def verdicts(self, texts: list[str], candidate_spans: pa.Array) -> pa.Array:
        """Verify each text's candidate spans, returning ``_VERIFICATION_SCHEMA`` in code points.

        A span is ``(start, end, source_id, theirs, suspected, later)``, where ``theirs`` holds the
        source shingles. A span without them is only known to share enough min-hashes: ``later`` means
        they are shared with earlier passages, and ``suspected`` that most of them are shared.
        """
        words = Words.of(texts)
        shingles = words.shingles(self.shingle_words)
        spans = candidate_spans.flatten()
        rows = Ragged.of_lengths(spans, candidate_spans.value_lengths().to_numpy()).rows
        starts, ends = (
            spans.field(i).to_numpy() + shingles.bounds[rows] for i in (0, 1)
        )
        has_source = spans.field("theirs").is_valid().to_numpy(zero_copy_only=False)
        flags = (spans.field(name).fill_null(False) for name in ("suspected", "later"))
        is_suspected, is_later, is_shared = (
            count_coverage(starts[mask], ends[mask], len(shingles.values)) > 0
            for mask in (*map(np.asarray, flags), ~has_source)
        )
        sourced_spans = spans.filter(has_source)
        source_shingles = Ragged.from_arrow(sourced_spans.field("theirs"))
        span_indices, run_starts, run_ends, is_exact = self._verified(
            shingles, starts[has_source], source_shingles
        )
        is_matched = count_coverage(run_starts, run_ends, len(shingles.values)) > 0
        run_rows = rows[has_source][span_indices]
        word_offsets = (words.hashes.bounds - shingles.bounds)[run_rows]
        duplicates = to_struct_array(
            start=words.starts.values[run_starts + word_offsets].astype(np.int32),
            end=words.ends.values[run_ends + word_offsets + self.words - 2].astype(
                np.int32
            ),
            source_id=sourced_spans.field("source_id").take(span_indices),
        )

        is_self_duplicate = self._echoed(shingles, np.flatnonzero(is_shared))
        needs_search = is_later & ~self._with_enclosed(
            shingles, is_matched | is_self_duplicate
        )
        excerpts, requests = self._excerpts(
            words, shingles, is_shared & ~is_exact, needs_search
        )
        return to_struct_array(
            repeats=Ragged(
                duplicates, np.searchsorted(run_rows, np.arange(len(texts) + 1))
            ).to_arrow(),
            unexplained=self._hashed(
                words, shingles, np.flatnonzero(is_suspected & ~is_matched)
            ),
            echoes=self._spans(words, shingles, is_self_duplicate & ~is_matched),
            excerpts=excerpts,
            requests=requests,
        )

    def _echoed(self, shingles: Ragged, starts: np.ndarray) -> np.ndarray:
        """Flag passages at ``starts`` identical to an earlier, non-overlapping one in the same text."""
        rows = np.searchsorted(shingles.bounds, starts, "right")
        hashes = hash_spans(shingles.values, starts, starts + self.width) + rows
        order = np.argsort(hashes)
        group_offsets = np.flatnonzero(
            np.diff(hashes[order], prepend=~hashes[order[:1]])
        )
        first_starts = np.minimum.reduceat(starts[order], group_offsets).repeat(
            np.diff(group_offsets, append=len(order))
        )
        is_self_duplicate = np.zeros(len(shingles.values), bool)
        is_self_duplicate[starts[order]] = starts[order] - first_starts >= self.words
        return is_self_duplicate

    def _with_enclosed(self, shingles: Ragged, is_removed: np.ndarray) -> np.ndarray:
        """Extend ``is_removed`` to the passages between two overlapping removed passages."""
        run_starts, run_ends = runs(is_removed)
        rows = np.searchsorted(shingles.bounds, run_starts, "right")
        overlaps = (run_starts[1:] - run_ends[:-1] < self.words - 1) & (
            rows[1:] == rows[:-1]
        )
        return is_removed | (
            count_coverage(
                run_ends[:-1][overlaps], run_starts[1:][overlaps], len(is_removed)
            )
            > 0
        )

    def _spans(self, words: Words, shingles: Ragged, mask: np.ndarray) -> pa.Array:
        """Return each text's ``(start, end)`` code point spans for the runs of passages in ``mask``."""
        run_starts, run_ends = runs(mask)
        bounds = np.searchsorted(run_starts, shingles.bounds)
        word_offsets = np.repeat(
            (words.hashes.bounds - shingles.bounds)[:-1], np.diff(bounds)
        )
        spans = to_struct_array(
            start=words.starts.values[run_starts + word_offsets].astype(np.int32),
            end=words.ends.values[run_ends + word_offsets + self.words - 2].astype(
                np.int32
            ),
        )
        return Ragged(spans, bounds).to_arrow()

    def _excerpts(
        self, words: Words, shingles: Ragged, mask: np.ndarray, needs_search: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Build paired ``EXCERPT_SCHEMA`` and ``REQUEST_SCHEMA`` lists per text for passages in ``mask``."""
        starts, ends = runs(mask)
        n_excerpts = -((starts - ends) // _PASSAGES_PER_EXCERPT)
        starts = np.repeat(starts, n_excerpts) + _PASSAGES_PER_EXCERPT * concat_ranges(
            0 * n_excerpts, n_excerpts
        )
        counts = np.minimum(np.repeat(ends, n_excerpts) - starts, _PASSAGES_PER_EXCERPT)
        rows = np.searchsorted(shingles.bounds, starts, "right") - 1

        padded, positions = self._padded(shingles)
        sizes = counts + self.reach - 1
        excerpt_shingles = Ragged.of_lengths(
            padded.values[concat_ranges(positions[starts] - self.slack, sizes)], sizes
        )
        # Pack the excerpt index into the high bits so that an excerpt's duplicate shingles sort together.
        keys = np.sort(
            (excerpt_shingles.rows << 40 | excerpt_shingles.values & (1 << 40) - 1)[
                excerpt_shingles.values != 0
            ]
        )
        duplicate_counts = np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(excerpt_shingles)
        )
        query_starts = np.flatnonzero(mask & needs_search)
        excerpt_indices = np.searchsorted(starts, query_starts, "right") - 1
        first_words = (
            query_starts
            + (words.hashes.bounds - shingles.bounds)[rows[excerpt_indices]]
        )
        queries = to_struct_array(
            at=(query_starts - starts[excerpt_indices]).astype(np.int32),
            start=words.starts.values[first_words].astype(np.int32),
            end=words.ends.values[first_words + self.words - 1].astype(np.int32),
        )
        origins = (starts - shingles.bounds[rows]).astype(np.int32)
        queries_by_excerpt = Ragged.of_lengths(
            queries, np.bincount(excerpt_indices, minlength=len(rows))
        )
        excerpts = to_struct_array(
            origin=origins,
            shingles=excerpt_shingles.to_arrow(),
            doubles=duplicate_counts.astype(np.int32),
            wanting=queries_by_excerpt.lengths > 0,
        )
        requests = to_struct_array(origin=origins, wanted=queries_by_excerpt.to_arrow())
        bounds = np.searchsorted(starts, shingles.bounds)
        return Ragged(excerpts, bounds).to_arrow(), Ragged(requests, bounds).to_arrow()

    def _hashed(self, words: Words, shingles: Ragged, starts: np.ndarray) -> pa.Array:
        """Return a two-part content hash and code point span for the passages at ``starts``, per text."""
        hash_parts = (
            hash_spans(values, starts, starts + self.width)
            for values in (shingles.values, mix64(shingles.values))
        )
        unit_windows = np.array(
            [shingles.rows[starts], *hash_parts, starts, starts + 1]
        )
        rows, content_hashes, check_hashes, starts, ends = _joined(unit_windows)
        word_offsets = (words.hashes.bounds - shingles.bounds)[rows]
        passages = to_struct_array(
            content=content_hashes,
            check=check_hashes,
            start=words.starts.values[starts + word_offsets].astype(np.int32),
            end=words.ends.values[ends + word_offsets + self.words - 2].astype(
                np.int32
            ),
        )
        return Ragged(passages, np.searchsorted(starts, shingles.bounds)).to_arrow()


def _joined(windows: np.ndarray) -> np.ndarray:
    """Merge consecutive ``(*labels, start, end)`` columns with equal labels and contiguous ranges."""
    is_run_start = np.ones(windows.shape[1], bool)
    is_run_start[1:] = np.diff(windows[:-2]).any(axis=0) | (
        windows[-2, 1:] != windows[-1, :-1]
    )
    return np.vstack(
        [windows[:-1, is_run_start], windows[-1, np.roll(is_run_start, -1)]]
    )


def _count_distinct(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows, axis=1)
    return 1 + (sorted_rows[:, 1:] != sorted_rows[:, :-1]).sum(axis=1)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    passages: Passages = Passages(),
) -> DataFrame:
    """Remove passages that duplicate an earlier passage in the same or another document.

    Text is split on whitespace and lowercased for matching. Every exact duplicate is found. A near
    duplicate is found if it shares enough min-hashes with any of its sources, regardless of which
    other texts contain them; by default, the probability is 0.97 at the threshold. Within a document,
    the source must end before the duplicate begins, and the document is listed as its own source.

    Adds or replaces ``removed_chars``, ``removed_spans`` (``(start, end)`` code point offsets into
    the original text) and ``source_ids`` (the documents those spans duplicate). Null text becomes
    empty, and text shorter than a passage is unchanged. Duplicate rows count as one document: they
    get the same result and are not deduplicated against each other. A null id sorts last and is not
    listed as a source. Texts are never truncated, and empty input gives empty output.
    """
    corpus = Corpus(docs, id_column, text_column)
    with falling_back_to(
        docs.sparkSession, SMALL_BATCH_CONFIG | _SHUFFLE_CLEANUP_CONFIG
    ):
        duplicates = find_repeats(corpus, passages)
    sources = duplicates.groupBy("key").agg(
        expr("sort_array(collect_set(source_id)) AS source_ids")
    )
    return corpus.annotated(
        merge_intervals(duplicates).join(sources, "key"),
        lambda removals: {
            text_column: remove_spans(corpus.text, removals["spans"]),
            "removed_chars": coalesce(removals["length"], lit(0)),
            "removed_spans": array_or_empty(removals["spans"]),
            "source_ids": array_or_empty(removals["source_ids"]),
        },
    )


def find_repeats(corpus: Corpus, passages: Passages) -> DataFrame:
    """Return duplicate code point spans as ``(key, start, end, source_id)``. Spans may overlap."""
    candidates = find_candidate_spans(corpus, passages)
    base_offsets = _compute_base_offsets(candidates, passages)
    spans_by_doc = _collect_candidate_spans(candidates, corpus, passages)
    verification_col = apply_text_udf(
        passages.verdicts, _VERIFICATION_SCHEMA, col("text"), col("stretches")
    )
    candidate_docs = (
        corpus.texts_of(base_offsets)
        .join(spans_by_doc.hint("merge"), "key")
        .join(base_offsets, "key")
    )
    candidate_docs = candidate_docs.withColumn("verdict", verification_col)
    verification = materialize(
        candidate_docs.select("key", "doc_id", "base", "verdict.*")
    )
    drop_scratch_tables(candidates, base_offsets)

    self_duplicates = verification.select(
        "key", inline("echoes"), col("doc_id").alias("source_id")
    )
    verified_duplicates = verification.select("key", inline("repeats")).unionByName(
        self_duplicates
    )
    exact_duplicates = materialize(_find_unmatched_duplicates(verification))
    # Excerpts and requests are stored separately so that each search step reads only what it needs.
    excerpts, requests = (
        verification.select("key", "doc_id", "base", inline(column)).withColumn(
            "excerpt", expr("base + origin")
        )
        for column in ("excerpts", "requests")
    )
    search_matches = search_sources(excerpts, requests, exact_duplicates, passages)
    duplicates = materialize(verified_duplicates.unionByName(search_matches))
    drop_scratch_tables(verification, exact_duplicates)
    return duplicates


def _compute_base_offsets(candidates: DataFrame, passages: Passages) -> DataFrame:
    """Return ``(key, base)``: each text's offset if all were concatenated in order, a passage apart."""
    extents = materialize(
        candidates.groupBy("position", "key").agg(F.max("end").alias("end"))
    )
    length_expr = f"bigint(end) + {passages.reach + passages.words}"
    with_offsets = with_totals_before(
        extents, [], ["position", "key"], base=("sum", length_expr)
    )
    base_offsets = materialize(with_offsets.select("key", "base"))
    drop_scratch_tables(extents)
    return base_offsets


def _collect_candidate_spans(
    candidates: DataFrame, corpus: Corpus, passages: Passages
) -> DataFrame:
    """Collect each document's candidate spans into ``stretches`` for :meth:`Passages.verdicts`."""
    sourced_spans = _with_source_shingles(
        candidates.filter("kind = 'sourced'"), corpus, passages
    )
    unsourced_spans = candidates.filter("kind != 'sourced'").selectExpr(
        "key",
        "start",
        "end",
        "kind = 'suspected' AS suspected",
        "kind = 'later' AS later",
    )
    span_expr = "struct(start, end, source_id, theirs, suspected, later)"
    spans_agg = expr(f"collect_list({span_expr}) AS stretches")
    all_spans = sourced_spans.unionByName(unsourced_spans, allowMissingColumns=True)
    return all_spans.groupBy("key").agg(spans_agg)


def _with_source_shingles(
    candidates: DataFrame, corpus: Corpus, passages: Passages
) -> DataFrame:
    """Join each candidate to its source, keeping only the aligned slice of the source's shingles."""
    shingles = apply_text_udf(passages.padded_shingles, "array<bigint>", col("text"))
    texts = corpus.texts_of(candidates.selectExpr("source AS key"))
    sources = texts.select("key", "doc_id", shingles).toDF(
        "source", "source_id", "padded"
    )
    joined = lookup_join(candidates, sources.hint("merge"), ["source"])
    length_expr = f"end - start + {passages.width - 1 + 2 * passages.slack}"
    slice_expr = (
        f"slice(padded, start + shift + {passages.width + 1}, {length_expr}) AS theirs"
    )
    return joined.selectExpr("key", "start", "end", "source_id", slice_expr)


def _find_unmatched_duplicates(verification: DataFrame) -> DataFrame:
    unmatched = verification.select("key", "doc_id", inline("unexplained"))
    hash_columns = ["content", "check"]
    first_occurrences = unmatched.groupBy(hash_columns).agg(
        expr(f"min(struct({POSITION_EXPR}, key, doc_id)) AS first"),
        count("*").alias("count"),
    )
    duplicates = lookup_join(
        unmatched, first_occurrences.filter("count > 1"), hash_columns, "inner"
    )
    return duplicates.filter("key != first.key").selectExpr(
        "key", "start", "end", "first.doc_id source_id"
    )
