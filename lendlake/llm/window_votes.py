"""Match compact windows by MinHash and count the votes of the matches.

Most windows have no match, and shuffling each as a separate row would cost more than computing it.
Each batch of texts therefore emits one packed payload per MinHash bucket, and a task matches one
bucket at a time. The bucket count scales with the corpus, which keeps each bucket small.

A MinHash that repeats in a small sample of the corpus is known to be shared, so its windows are
salted across all buckets, and their first occurrences are merged afterwards. The sample affects
only how windows are partitioned, never which are kept.
"""

from collections.abc import Iterator
from functools import partial
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, explode, octet_length

from lendlake.functions.sql import exprs
from lendlake.llm.arrays import find_covered_spans
from lendlake.llm.batches import (
    apply_text_udf,
    iter_chunk_slices,
    decode_strings,
    rebatch_by_group,
)
from lendlake.llm.corpus import POSITION_EXPR, Corpus
from lendlake.sources.folders import materialize, drop_scratch_tables

if TYPE_CHECKING:
    from lendlake.llm.substring_dedup import Passages

# Each bucket holds the windows of roughly this many bytes of text.
BUCKET_TEXT_BYTES = 4 << 20
# Sample one in this many documents to find frequent MinHashes, and cap how many are salted.
PROBE_ONE_IN = 50
_MAX_FREQUENT_HASHES = 200_000

_LOCATION_COLUMNS = ("position", "key", "centre")
_WINDOW_DTYPE = np.dtype(
    [(name, np.int64) for name in ("position", "key", "minhash")]
    + [(name, np.int32) for name in ("centre", "start", "end")]
)
# ``first`` and ``tied`` are computed per MinHash and bucket, and ``leads`` flags the first window
# of that group. ``minhash`` is null unless it is salted across buckets.
_SHARED_WINDOWS_SCHEMA = (
    "position bigint, key bigint, start int, end int, centre int, minhash bigint, "
    "first struct<position: bigint, key: bigint, centre: int>, tied boolean, leads boolean"
)
_SPANS_SCHEMA = "position bigint, key bigint, source bigint, shift int, start int, end int, kind string"


def find_candidate_spans(corpus: Corpus, passages: "Passages") -> DataFrame:
    """Materialize the spans of passages with enough votes of a ``kind``, as ``_SPANS_SCHEMA``.

    In ``sourced`` spans the votes agree on an earlier ``source`` and the ``shift`` into it. The
    other kinds only have MinHashes that occur elsewhere: ``shared`` has enough of them, ``later``
    has enough that may have occurred earlier, and ``suspected`` has mostly ones that mask a source.
    """
    shared_windows = materialize(_find_shared_windows(corpus, passages))
    salted_groups = shared_windows.filter("leads AND minhash IS NOT NULL").groupBy(
        "minhash"
    )
    first_occurrences = broadcast(
        salted_groups.agg(*exprs("min(first) AS earliest", "any(tied) AS ever_tied"))
    )
    matches = shared_windows.join(first_occurrences, "minhash", "left").withColumns(
        {"first": coalesce("earliest", "first"), "tied": coalesce("ever_tied", "tied")}
    )
    votes = (
        _build_votes(matches, passages).repartition("key").sortWithinPartitions("key")
    )
    spans = materialize(
        votes.mapInArrow(partial(_count_votes, passages), _SPANS_SCHEMA)
    )
    drop_scratch_tables(shared_windows)
    return spans


def _find_shared_windows(corpus: Corpus, passages: "Passages") -> DataFrame:
    """Find windows whose MinHash occurs in disjoint passages, as ``_SHARED_WINDOWS_SCHEMA``."""
    frequent = _find_frequent_minhashes(corpus, passages)
    total_bytes = corpus.rows.agg(F.sum(octet_length(corpus.text))).first()[0] or 0
    pack_windows = partial(
        _pack_windows_by_bucket,
        passages,
        frequent,
        total_bytes // BUCKET_TEXT_BYTES + 1,
    )

    def match_bucket(bucket: pa.Table) -> pa.Table:
        windows = np.frombuffer(b"".join(bucket["windows"].to_pylist()), _WINDOW_DTYPE)
        return _pair_with_first_occurrence(
            _find_recurring_windows(windows, frequent, passages.words), frequent
        )

    texts = corpus.without_repeats(corpus.texts()).selectExpr(
        POSITION_EXPR, "key", "text"
    )
    packed_windows = texts.mapInArrow(pack_windows, "bucket bigint, windows binary")
    return packed_windows.groupBy("bucket").applyInArrow(
        match_bucket, _SHARED_WINDOWS_SCHEMA
    )


def _find_frequent_minhashes(corpus: Corpus, passages: "Passages") -> np.ndarray:
    """Return up to ``_MAX_FREQUENT_HASHES`` MinHashes that each occur in multiple documents."""
    minhashes = apply_text_udf(passages.minhashes, "array<bigint>", col("text"))
    sample = corpus.texts().filter(f"pmod(key, {PROBE_ONE_IN}) = 0")
    counts = sample.select("key", explode(minhashes).alias("minhash")).groupBy(
        "minhash"
    )
    counts = counts.agg(*exprs("count(*) AS count", "min(key) < max(key) AS shared"))
    shared_counts = materialize(counts.filter("shared"))
    total = shared_counts.agg(F.sum("count")).first()[0] or 0
    frequent = (
        shared_counts.filter(f"count > {total // _MAX_FREQUENT_HASHES}")
        .select("minhash")
        .collect()
    )
    drop_scratch_tables(shared_counts)
    return np.array([row.minhash for row in frequent], np.int64)


def _pack_windows_by_bucket(
    passages: "Passages",
    frequent: np.ndarray,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        window_chunks = [
            _compute_windows(batch[chunk], passages)
            for chunk in iter_chunk_slices(batch["text"])
        ]
        windows = np.concatenate(window_chunks)
        if not len(windows):
            continue
        is_frequent = np.isin(windows["minhash"], frequent)
        bucket_ids = np.where(is_frequent, windows["key"], windows["minhash"]) % buckets
        order = np.argsort(bucket_ids, kind="stable")
        run_starts, _ = _find_runs(bucket_ids[order])
        payloads = [
            group.tobytes() for group in np.split(windows.take(order), run_starts[1:])
        ]
        yield pa.record_batch(
            {"bucket": bucket_ids[order[run_starts]], "windows": payloads}
        )


def _compute_windows(documents: pa.RecordBatch, passages: "Passages") -> np.ndarray:
    row_indices, *window_fields = passages.windows(decode_strings(documents["text"]))
    document_fields = (
        documents[name].to_numpy()[row_indices] for name in ("position", "key")
    )
    windows = np.empty(len(row_indices), _WINDOW_DTYPE)
    for name, values in zip(
        _WINDOW_DTYPE.names, (*document_fields, *window_fields), strict=True
    ):
        windows[name] = values
    return windows


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    run_starts = np.flatnonzero(np.diff(sorted_values, prepend=~sorted_values[:1]))
    return run_starts, np.diff(run_starts, append=len(sorted_values))


def _find_recurring_windows(
    windows: np.ndarray, frequent: np.ndarray, distance: int
) -> np.ndarray:
    """Keep windows whose MinHash is in multiple texts, or over ``distance`` words apart in one."""
    windows = windows.take(np.argsort(windows["minhash"]))
    run_starts, run_lengths = _find_runs(windows["minhash"])
    run_min, run_max = (
        partial(ufunc.reduceat, indices=run_starts)
        for ufunc in (np.minimum, np.maximum)
    )
    in_multiple_docs = run_min(windows["key"]) < run_max(windows["key"])
    exceeds_distance = run_max(windows["end"]) - run_min(windows["start"]) > distance
    is_frequent = np.isin(windows["minhash"][run_starts], frequent)
    return windows.compress(
        np.repeat(in_multiple_docs | exceeds_distance | is_frequent, run_lengths)
    )


def _pair_with_first_occurrence(windows: np.ndarray, frequent: np.ndarray) -> pa.Table:
    location_keys = (windows[name] for name in reversed(_LOCATION_COLUMNS))
    windows = windows.take(
        np.lexsort([*location_keys, windows["centre"] < 0, windows["minhash"]])
    )
    minhashes = windows["minhash"].copy()
    missing_centre = windows["centre"] < 0
    run_starts, run_lengths = _find_runs(minhashes)
    first_indices = run_starts.repeat(run_lengths)
    first_location = [windows[name][first_indices] for name in _LOCATION_COLUMNS]
    return pa.table(
        {
            **{name: windows[name] for name in ("position", "key", "start", "end")},
            "centre": pa.array(windows["centre"].copy(), mask=missing_centre),
            "minhash": pa.array(minhashes, mask=~np.isin(minhashes, frequent)),
            "first": pa.StructArray.from_arrays(
                first_location,
                _LOCATION_COLUMNS,
                mask=pa.array(missing_centre[first_indices]),
            ),
            "tied": missing_centre[run_starts + run_lengths - 1].repeat(run_lengths),
            "leads": first_indices == np.arange(len(first_indices)),
        }
    )


def _build_votes(matches: DataFrame, passages: "Passages") -> DataFrame:
    """Compare each window to its MinHash's first occurrence and flag the span kinds it votes for.

    Windows without a ``centre`` have no shift or ordering, so any window that shares a ``tied``
    MinHash with one may come after it.
    """
    compared = matches.selectExpr(
        "*",
        "coalesce(first.key, key) AS source",
        "coalesce(first.centre - centre, 0) AS shift",
        f"centre IS NOT NULL AND struct({', '.join(_LOCATION_COLUMNS)}) > first AS follows",
    )
    return compared.selectExpr(
        *("position", "key", "source", "shift", "start", "end"),
        # At a one-passage shift the source's margin overlaps the duplicate; later steps handle it.
        f"follows AND (source != key OR shift < {-passages.words}) AS sourced",
        "follows OR centre IS NULL AS suspected",
        "follows OR tied AS later",
    )


def _count_votes(
    passages: "Passages", batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "key"):
        _, keys, sources, shifts, starts, ends, sourced, suspected, later = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        document_ids = _first_occurrence_indices(keys)
        alignment_ids = _first_occurrence_indices(keys, sources, shifts)
        # A text's prefix can be a source for its later words only once it forms a full passage.
        clamped_starts = np.where(sources == keys, np.maximum(starts, -shifts), starts)
        vote_rules = {
            "sourced": (
                alignment_ids,
                clamped_starts,
                sourced & (clamped_starts < ends),
                passages.votes,
            ),
            "shared": (document_ids, starts, slice(None), passages.votes),
            "later": (document_ids, starts, later, passages.votes),
            # A passage's first occurrence misses the votes of its duplicates only if this many
            # of its MinHashes are tied or occurred earlier. Both are then marked as suspected.
            "suspected": (
                document_ids,
                starts,
                suspected,
                passages.hashes - passages.votes + 1,
            ),
        }
        for kind, (group_ids, vote_starts, mask, min_votes) in vote_rules.items():
            row_indices, *bounds = find_covered_spans(
                group_ids[mask], vote_starts[mask], ends[mask], min_votes
            )
            key_columns = (column.take(row_indices) for column in batch.columns[:4])
            columns = [
                *key_columns,
                *map(pa.array, bounds),
                pa.repeat(kind, len(row_indices)),
            ]
            yield pa.record_batch(columns, [*batch.column_names[:6], "kind"])


def _first_occurrence_indices(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the index of the first row with the same values."""
    order = np.lexsort(columns)
    is_run_start = np.concatenate(
        [[True], np.diff(np.array(columns)[:, order]).any(axis=0)]
    )
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_run_start][np.cumsum(is_run_start) - 1]
    return first_indices
