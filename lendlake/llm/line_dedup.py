"""Remove runs of lines that occur earlier in the corpus, using winnowing.

The minimum line hash in each window of lines is a fingerprint, so two equal runs of that length are
guaranteed to share one (Schleimer, Wilkerson and Aiken, SIGMOD 2003). Each occurrence of a shared
fingerprint is expanded to the windows that contain it, and each window is compared with its first
occurrence rather than pairwise. Overlapping duplicate windows are merged to recover the full run.
To also remove duplicates shorter than a window, the remaining lines are compared directly.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_prepend,
    coalesce,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    sequence,
    size,
    when,
    zip_with,
)

from lendlake.llm.arrays import Ragged, concat_ranges
from lendlake.llm.batches import apply_text_udf, to_struct_array, remove_spans
from lendlake.llm.corpus import POSITION_EXPR, Corpus, array_or_empty
from lendlake.llm.intervals import merge_intervals
from lendlake.operators.joins import lookup_join
from lendlake.sources.folders import materialize, drop_scratch_tables

# Minimum winnowing window. With a smaller window, nearly every line would be a fingerprint.
MIN_RUN = 3

# Each line's 128-bit hash is stored as two 64-bit halves; only the first is used for winnowing.
_LINES_SCHEMA = (
    "struct<hashes: array<bigint>, checks: array<bigint>, offsets: array<int>, "
    "fingerprinted: array<int>>"
)


def remove_repeated_lines(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_run: int = MIN_RUN,
) -> DataFrame:
    """Remove every duplicate run of ``min_run`` or more lines from each text.

    A run is a duplicate if it occurs in an earlier document or earlier in the same one. Lines are
    split on line feeds, stripped of surrounding whitespace and compared by 128-bit hash. Blank lines
    neither count toward nor interrupt a run, and are kept or removed with the preceding line.

    Adds or replaces ``removed_lines`` and ``removed_spans``, the ``(start, end)`` code point ranges
    removed from the original text. Null texts become empty. Duplicate rows count as one document:
    they get the same result and are not deduplicated against each other. Null ids sort last. Texts
    are never truncated, and empty input gives empty output.
    """
    if min_run < 1:
        raise ValueError("a run has at least one line")
    corpus = Corpus(docs, id_column, text_column)
    window = max(min_run, MIN_RUN)
    winnowed = apply_text_udf(
        lambda texts: fingerprint_lines(texts, window), _LINES_SCHEMA, F.col("text")
    )
    lines = (
        corpus.texts()
        .withColumn("lines", winnowed)
        .selectExpr("key", POSITION_EXPR, "lines.*")
    )
    lines = materialize(lines.distinct())

    duplicates = runs = materialize(
        _find_duplicate_windows(_with_candidate_windows(lines, window), window)
    )
    if min_run < window:
        duplicates = runs.union(
            _find_duplicate_windows(
                _with_uncovered_windows(runs, lines, min_run), min_run
            )
        )
    to_code_points = (
        "run -> struct(offsets[run.start] AS start, offsets[run.end] AS end)"
    )
    removals = (
        merge_intervals(duplicates)
        .join(lines, "key")
        .selectExpr("key", "length", f"transform(spans, {to_code_points}) AS spans")
    )
    cleaned = corpus.annotated(
        removals,
        lambda removal: {
            text_column: remove_spans(corpus.text, removal["spans"]),
            "removed_lines": coalesce(removal["length"], lit(0)),
            "removed_spans": array_or_empty(removal["spans"]),
        },
    )
    drop_scratch_tables(lines, runs)
    return cleaned


def winnow(hashes: Ragged, window: int) -> Ragged:
    """Return each row's distinct window-minimum hash positions, taking the rightmost on ties."""
    ends = concat_ranges(
        hashes.bounds[:-1] + window - 1, np.maximum(hashes.lengths - window + 1, 0)
    )
    reversed_windows = hashes.values[ends[:, None] - np.arange(window)]
    min_positions = np.unique(ends - reversed_windows.argmin(axis=1))
    bounds = np.searchsorted(min_positions, hashes.bounds)
    row_starts = np.repeat(hashes.bounds[:-1], np.diff(bounds))
    return Ragged((min_positions - row_starts).astype(np.int32), bounds)


def fingerprint_lines(texts: list[str], window: int) -> pa.Array:
    """Return each text's line hashes, offsets and fingerprint positions as ``_LINES_SCHEMA``."""
    digests, offsets = zip(*map(_hash_lines, texts), strict=True)
    halves = np.frombuffer(b"".join(map(b"".join, digests)), np.int64).reshape(-1, 2).T
    hashes, checks = (
        Ragged.of_lengths(half, list(map(len, digests))) for half in halves
    )
    return to_struct_array(
        hashes=hashes.to_arrow(),
        checks=checks.to_arrow(),
        offsets=pa.array(offsets, pa.list_(pa.int32())),
        fingerprinted=winnow(hashes, window).to_arrow(),
    )


def _hash_lines(text: str) -> tuple[list[bytes], list[int]]:
    """Return hashes and start offsets of non-blank lines, with ``len(text)`` as a final offset."""
    hashes, offsets, offset = [], [], 0
    for line in text.split("\n"):
        if content := line.strip():
            hashes.append(xxhash.xxh3_128_digest(content.encode()))
            offsets.append(offset)
        offset += len(line) + 1
    return hashes, [*offsets, len(text)]


def _with_candidate_windows(lines: DataFrame, window: int) -> DataFrame:
    """Return documents with shared fingerprints, adding ``starts`` for windows that contain one."""
    fingerprints = lines.selectExpr(
        "key",
        "inline(transform(fingerprinted, i -> struct(hashes[i] AS hash, i AS line)))",
    )
    shared_hashes = fingerprints.groupBy("hash").count().filter("count > 1")
    matches = lookup_join(fingerprints, shared_hashes, ["hash"], "left_semi")
    anchors = matches.groupBy("key").agg(collect_list("line").alias("anchors"))
    start_range = f"sequence(greatest(line - {window - 1}, 0), least(line, size(hashes) - {window}))"
    starts_expr = f"array_distinct(flatten(transform(anchors, line -> {start_range})))"
    return anchors.join(lines, "key").withColumn("starts", expr(starts_expr))


def _with_uncovered_windows(
    runs: DataFrame, lines: DataFrame, window: int
) -> DataFrame:
    """Add the ``starts`` of each document's short windows not contained in any of the ``runs``.

    Any window inside a duplicate run also occurs earlier, so no first occurrence is skipped.
    """
    covered_starts = merge_intervals(
        runs.withColumn("end", F.col("end") - (window - 1))
    )
    spans = array_or_empty(F.col("spans"))
    gaps = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], size("hashes") - (window - 1)),
        lambda start, end: when(start < end, sequence(start, end - 1)),
    )
    return lines.join(covered_starts, "key", "left").withColumn(
        "starts", flatten(array_compact(gaps))
    )


def _find_duplicate_windows(documents: DataFrame, window: int) -> DataFrame:
    """Return ``(key, start, end)`` for the windows at ``starts``, excluding first occurrences."""
    hash_cols = ["hashes", "checks"]
    hash_exprs = ", ".join(
        f"xxhash64(slice({col}, i + 1, {window})) AS {col}" for col in hash_cols
    )
    location = "struct(position, key, i AS start) AS place"
    windows = documents.selectExpr(
        f"inline(transform(starts, i -> struct({location}, {hash_exprs})))"
    )
    first_seen = windows.groupBy(hash_cols).agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    duplicates = lookup_join(
        windows, first_seen.filter("n > 1"), hash_cols, "inner"
    ).filter("place > first")
    return duplicates.selectExpr(
        "place.key", "place.start", f"place.start + {window} AS end"
    )
