"""Exact search for the sources of passages that MinHash voting left unmatched.

1. In a repeated passage, the first and last n-gram and most of the others have occurred before. A
   single n-gram count therefore prunes most passages, with no false negatives.
2. A source can lack only a few of a passage's n-grams, so it contains one of the few rarest. These
   are the anchors. Like a min-hash, each anchor is shared by an interval of passages.
3. Each interval is compared with its anchor's postings in rounds of increasing size, until it is
   matched or the postings are exhausted. Rare anchors have few postings, and common ones yield a
   source early, which avoids an all-pairs comparison of a passage's variants.

A ``place`` is an n-gram's global position in the corpus, so one comparison determines order.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, collect_list, expr

from lendlake.functions.sql import exprs
from lendlake.llm.arrays import Ragged
from lendlake.llm.batches import to_struct_array
from lendlake.llm.bloom import split_by_membership
from lendlake.llm.corpus import prefiltered_join
from lendlake.operators.joins import lookup_join
from lendlake.sources.folders import materialize, drop_scratch_tables

if TYPE_CHECKING:
    from lendlake.llm.substring_dedup import Passages

# Query passages: the offset of each in its row's n-grams, and its code point range.
_QUERY_PASSAGES_SCHEMA = "array<struct<at: int, start: int, end: int>>"
# Consecutive passages starting at ``origin``: their n-grams including the slack at both ends, the
# number of duplicate n-grams, and whether any of the passages needs a source.
EXCERPT_SCHEMA = (
    "struct<origin: int, shingles: array<bigint>, doubles: int, wanting: boolean>"
)
REQUEST_SCHEMA = f"struct<origin: int, wanted: {_QUERY_PASSAGES_SCHEMA}>"
# An anchor, the n-grams starting at ``place``, and the query passages in them that use the anchor.
_INTERVALS_SCHEMA = f"key bigint, excerpt bigint, shingle bigint, place bigint, own array<bigint>, wanted {_QUERY_PASSAGES_SCHEMA}"
_MATCHES_SCHEMA = "key bigint, excerpt bigint, start int, end int, source_id bigint"

_INITIAL_POSTINGS = 16
_GROWTH_FACTOR = 16
_POSTINGS_PER_TILE = 64
_EPSILON = 1e-9


def search_sources(
    excerpts: DataFrame, requests: DataFrame, resolved: DataFrame, passages: "Passages"
) -> DataFrame:
    """Return ``resolved`` plus a row for each other query that repeats a passage of any excerpt.

    ``excerpts`` has ``key``, ``doc_id``, the fields of ``EXCERPT_SCHEMA`` and ``excerpt``, the
    global position of its first n-gram. ``requests`` has the same for ``REQUEST_SCHEMA``, and
    ``resolved`` has ``(key, start, end, source_id)``.
    """
    counts = materialize(_count_shingles(excerpts))
    candidates = materialize(
        _filter_candidate_passages(requests, counts, resolved, passages)
    )
    pending = materialize(_build_intervals(excerpts, candidates, counts, passages))
    drop_scratch_tables(counts, candidates)
    postings = _build_postings(excerpts, pending, passages)
    lower, upper = 0, _INITIAL_POSTINGS
    while not pending.isEmpty():
        round_postings = postings.filter(f"lot >= {lower} AND lot < {upper}")
        matches = _match_against_postings(pending, round_postings, excerpts, passages)
        resolved = resolved.unionByName(matches.drop("excerpt"))
        remaining = postings.filter(f"lot >= {upper}")
        previous = pending
        pending = materialize(_get_unmatched_intervals(pending, matches, remaining))
        drop_scratch_tables(previous)
        lower, upper = upper, upper * _GROWTH_FACTOR
    drop_scratch_tables(pending, postings)
    return resolved


def _explode_shingles(excerpts: DataFrame, *columns: str) -> DataFrame:
    exploded = excerpts.selectExpr(
        "excerpt", *columns, "posexplode(shingles) AS (i, shingle)"
    )
    return exploded.filter("shingle != 0")


def _count_shingles(excerpts: DataFrame) -> DataFrame:
    """Return ``(shingle, count, first, doubles)``, with a null ``shingle`` if it occurs once."""
    aggs = exprs("count(*) count", "min(excerpt + i) first", "max(doubles) doubles")
    counts = _explode_shingles(excerpts, "doubles", "wanting").groupBy("shingle")
    counts = counts.agg(*aggs, bool_or("wanting").alias("wanting")).filter("wanting")
    return counts.selectExpr(
        "IF(count > 1, shingle, NULL) AS shingle", "count", "first", "doubles"
    )


def _filter_candidate_passages(
    requests: DataFrame, counts: DataFrame, resolved: DataFrame, passages: "Passages"
) -> DataFrame:
    """Return ``(excerpt, wanted)`` without passages that are resolved or too novel to match."""
    first_seen = counts.groupBy(expr("first DIV 64 AS word"))
    first_seen = first_seen.agg(expr("bit_or(shiftleft(1L, int(first % 64))) AS bits"))
    queries = requests.filter("size(wanted) > 0").select("key", "excerpt", "wanted")
    last_bit = f"excerpt + array_max(wanted.at) + {passages.reach + 64}"
    words_expr = f"explode(sequence(excerpt DIV 64, ({last_bit}) DIV 64)) AS word"
    words = queries.selectExpr("excerpt", words_expr)
    masks = words.join(first_seen, "word", "left").fillna(0).groupBy("excerpt")
    masks = masks.agg(expr("sort_array(collect_list(struct(word, bits))).bits AS bits"))

    df = queries.join(masks, "excerpt").selectExpr(
        "key", "excerpt", "bits", "inline(wanted)"
    )
    head = _bitmap_word_at(passages.slack)
    tail = _bitmap_word_at(passages.slack + passages.width - 1)
    new_count = f"bit_count({head} & {(1 << min(passages.width, 63)) - 1}L)"
    max_new = int((1 - passages.threshold) * passages.width + _EPSILON)
    df = df.filter(f"({head} | {tail}) & 1 = 0 AND {new_count} <= {max_new}")
    df = df.join(resolved, ["key", "start"], "left_anti").groupBy("excerpt")
    return df.agg(expr("sort_array(collect_list(struct(at, start, end))) AS wanted"))


def _bitmap_word_at(offset: int) -> str:
    """Return SQL for the 64 bits of ``bits`` starting at n-gram ``at + offset`` of an excerpt."""
    bit = f"int(excerpt % 64 + at + {offset})"
    low, high = (f"bits[({bit} >> 6) + {step}]" for step in (0, 1))
    return f"(shiftrightunsigned({low}, {bit} % 64) | shiftleft({high} << 1, 63 - {bit} % 64))"


def _build_intervals(
    excerpts: DataFrame, candidates: DataFrame, counts: DataFrame, passages: "Passages"
) -> DataFrame:
    """Group the candidate passages by anchor into ``_INTERVALS_SCHEMA`` rows."""
    queries = excerpts.filter("wanting").select("key", "excerpt", "shingles")
    extents = candidates.selectExpr(
        "excerpt", "array_min(wanted.at) AS low", "array_max(wanted.at) AS high"
    )
    shingles = _explode_shingles(
        prefiltered_join(queries, extents, "excerpt"), "low", "high"
    )
    shingles = shingles.filter(f"i > low AND i < high + {passages.reach}")
    repeated = lookup_join(shingles, counts, ["shingle"], "inner").filter(
        "excerpt + i > first"
    )
    seen = expr(
        "collect_list(struct(i, count, first - excerpt AS first, doubles)) AS seen"
    )
    df = prefiltered_join(queries, candidates, "excerpt")
    df = df.join(repeated.groupBy("excerpt").agg(seen), "excerpt")
    df = df.select("key", "excerpt", "shingles", "wanted", "seen")
    return df.mapInArrow(partial(_anchor_batches, passages), _INTERVALS_SCHEMA)


def _anchor_batches(
    passages: "Passages", batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        intervals, contexts, selections = [], [], []
        queries = Ragged.of_lengths(
            batch["wanted"].flatten(), batch["wanted"].value_lengths()
        )
        offsets, starts, ends = (field.to_numpy() for field in queries.values.flatten())
        offsets = Ragged(offsets + passages.slack, queries.bounds)
        shingles = Ragged.from_arrow(batch["shingles"])
        for row, seen in enumerate(batch["seen"]):
            for indices, anchor in _select_anchors(
                shingles[row], offsets[row], seen.values, passages
            ):
                first, last = offsets[row][indices[[0, -1]]]
                intervals.append((row, anchor, first))
                contexts.append(shingles[row][first : last + passages.width])
                selections.append(queries.bounds[row] + indices)
        if not intervals:
            continue
        rows, anchors, first_offsets = map(np.array, zip(*intervals, strict=True))
        selected = Ragged.of_lengths(
            np.concatenate(selections), list(map(len, selections))
        )
        query_structs = to_struct_array(
            at=offsets.values[selected.values] - first_offsets[selected.rows],
            start=starts[selected.values],
            end=ends[selected.values],
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "excerpt": batch["excerpt"].take(rows),
                "shingle": anchors,
                "place": batch["excerpt"].to_numpy()[rows] + first_offsets,
                "own": pa.array(contexts),
                "wanted": Ragged(query_structs, selected.bounds).to_arrow(),
            }
        )


def _select_anchors(
    shingles: np.ndarray,
    offsets: np.ndarray,
    seen: pa.StructArray,
    passages: "Passages",
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield ``(indices into offsets, anchor)`` for each anchor and the passages that use it.

    An n-gram that did not occur before a passage counts against the mismatch budget but cannot be
    an anchor. A source with duplicate n-grams is a smaller set, so it may be missing more.
    """
    width = passages.width
    threshold = passages.threshold
    vocab, shingle_ids = np.unique(shingles, return_inverse=True)
    positions, *stats = (field.to_numpy() for field in seen.flatten())
    stats_table = np.tile([[0], [len(shingles)], [0]], len(vocab))
    stats_table[:, shingle_ids[positions]] = stats
    counts, first_seen, dup_counts = stats_table

    members = _build_membership_matrix(shingle_ids, offsets, width, len(vocab))
    is_seen = first_seen < offsets[:, None]
    sizes = members.sum(axis=1)
    endpoints = shingle_ids[[offsets, offsets + width - 1]]
    max_missing = sizes - _min_overlap(
        sizes, width - dup_counts[endpoints].min(axis=0), threshold
    )
    budget = np.where(
        (first_seen[endpoints] < offsets).all(axis=0),
        max_missing - (members > is_seen).sum(1),
        -1,
    )
    if budget.max() < 0:
        return
    by_rarity = np.argsort(counts, kind="stable")
    ranked = (members & is_seen)[:, by_rarity]
    ranks = ranked.cumsum(axis=1, dtype=np.int32)
    is_anchor = ranked & (ranks <= np.floor(budget).astype(np.int32)[:, None] + 1)
    for column in np.flatnonzero(is_anchor.any(axis=0)):
        yield np.flatnonzero(is_anchor[:, column]), vocab[by_rarity[column]]


def _build_membership_matrix(
    shingle_ids: np.ndarray, offsets: np.ndarray, width: int, vocab_size: int
) -> np.ndarray:
    """Build a boolean matrix with one row per passage and one column per n-gram id."""
    members = np.zeros((len(offsets), vocab_size), bool)
    columns = shingle_ids.take(offsets[:, None] + np.arange(width))
    members.put(columns + np.arange(0, members.size, vocab_size)[:, None], True)
    return members


def _min_overlap(
    sizes: np.ndarray, other_sizes: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the overlap that sets of ``sizes`` need to match a set of at least ``other_sizes``."""
    return (
        threshold * np.maximum(sizes, (sizes + other_sizes) / (1 + threshold))
        - _EPSILON
    )


def _build_postings(
    excerpts: DataFrame, intervals: DataFrame, passages: "Passages"
) -> DataFrame:
    """Build an inverted index ``(shingle, excerpt, low, high, lot)`` from anchors to passages.

    Identical excerpts are deduplicated, keeping the first. ``lot`` gives each anchor's postings a
    pseudorandom order.
    """
    hashed = excerpts.selectExpr("*", "explode(array(xxhash64(shingles))) AS content")
    hits, _ = split_by_membership(
        _explode_shingles(hashed, "content"), intervals, "shingle"
    )
    ranges = hits.groupBy(
        "shingle", "content", expr(f"i DIV {passages.width} AS block")
    ).agg(
        F.min("excerpt").alias("excerpt"),
        expr(f"greatest(min(i) - {passages.slack + passages.width - 1}, 0) AS low"),
        expr(f"max(i) - {passages.slack} AS high"),
    )
    ranges = materialize(ranges.filter("low <= high"))
    bucketed = lookup_join(
        ranges, ranges.groupBy("shingle").count(), ["shingle"]
    ).selectExpr(
        "shingle",
        "excerpt",
        "low",
        "high",
        "pmod(xxhash64(content, block), count) AS lot",
    )
    postings = materialize(bucketed)
    drop_scratch_tables(ranges)
    return postings


def _match_against_postings(
    intervals: DataFrame, postings: DataFrame, excerpts: DataFrame, passages: "Passages"
) -> DataFrame:
    """Materialize a ``_MATCHES_SCHEMA`` table of the passages with a source in ``postings``."""
    hit = f"struct(shingle, low, high, lot DIV {_POSTINGS_PER_TILE} AS tile)"
    by_excerpt = _filter_by_anchors(postings, intervals).groupBy("excerpt")
    hits = materialize(by_excerpt.agg(expr(f"collect_list({hit}) AS hits")))

    context = f"slice(shingles, low + 1, high - low + {passages.reach}) AS context"
    candidates = prefiltered_join(excerpts, hits, "excerpt").selectExpr(
        "*", "inline(hits)"
    )
    candidates = candidates.filter(
        f"low + {passages.reach} <= size(shingles)"
    ).selectExpr(
        "shingle",
        "tile",
        f"struct(excerpt + low AS place, doubles, doc_id, {context}) AS holder",
    )
    tiles = candidates.groupBy("shingle", "tile").agg(
        collect_list("holder").alias("holders")
    )
    joined = lookup_join(intervals, tiles.hint("merge"), ["shingle"], "inner")
    matches = joined.mapInArrow(partial(_match_batches, passages), _MATCHES_SCHEMA)
    by_passage = matches.groupBy("key", "excerpt", "start", "end")
    result = materialize(by_passage.agg(F.min("source_id").alias("source_id")))
    drop_scratch_tables(hits)
    return result


def _filter_by_anchors(df: DataFrame, anchors: DataFrame) -> DataFrame:
    return lookup_join(
        df, anchors.select("shingle").distinct(), ["shingle"], "left_semi"
    )


def _match_batches(
    passages: "Passages", batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queries, candidates = (
            Ragged.of_lengths(batch[name].flatten(), batch[name].value_lengths())
            for name in ("wanted", "holders")
        )
        flat_offsets, starts, ends = queries.values.flatten()
        positions, dup_counts, source_ids, contexts = candidates.values.flatten()
        shingles = Ragged.from_arrow(batch["own"])
        contexts = Ragged.from_arrow(contexts)
        lags = (
            batch["place"].to_numpy()[candidates.rows]
            - positions.to_numpy()
            - passages.slack
        )
        offsets = Ragged(flat_offsets.to_numpy(), queries.bounds)
        dup_counts = dup_counts.to_numpy()
        source_indices = np.full(len(flat_offsets), -1)
        for row, (low, high) in enumerate(pairwise(candidates.bounds.tolist())):
            tile = contexts.between(low, high), lags[low:high], dup_counts[low:high]
            for repeats, candidate in _find_first_sources(
                shingles[row], offsets[row], *tile, passages
            ):
                source_indices[queries.bounds[row] + repeats] = low + candidate
        matched = np.flatnonzero(source_indices >= 0)
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(queries.rows[matched])
                    for name in ("key", "excerpt")
                },
                "start": starts.take(matched),
                "end": ends.take(matched),
                "source_id": source_ids.take(source_indices[matched]),
            }
        )


def _find_first_sources(
    query_shingles: np.ndarray,
    offsets: np.ndarray,
    contexts: Ragged,
    lags: np.ndarray,
    dup_counts: np.ndarray,
    passages: "Passages",
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield ``(passage indices, candidate index)``, pairing each passage with its first source."""
    width = passages.width
    # Only verify candidates that contain a passage's first and last n-gram and overlap it enough.
    vocab, shingle_ids = np.unique(query_shingles, return_inverse=True)
    members = _build_membership_matrix(shingle_ids, offsets, width, len(vocab)).astype(
        np.float32
    )
    columns = np.searchsorted(vocab, contexts.values)
    in_vocab = vocab.take(columns, mode="clip") == contexts.values
    present = np.zeros((len(contexts), len(vocab)), bool)
    present[contexts.rows[in_vocab], columns[in_vocab]] = True
    min_overlap = _min_overlap(
        members.sum(1), width - dup_counts[:, None], passages.threshold
    )
    eligible = (
        present[:, shingle_ids[offsets]] & present[:, shingle_ids[offsets + width - 1]]
    )
    eligible &= (present @ members.T >= min_overlap) & (
        lags[:, None] + offsets >= passages.words
    )

    candidates = np.flatnonzero(eligible.any(axis=1))
    for i in candidates[np.argsort(-lags[candidates])]:
        if len(pending := np.flatnonzero(eligible[i])):
            repeats = pending[
                _flag_repeated_passages(
                    query_shingles, offsets[pending], contexts[i], lags[i], passages
                )
            ]
            eligible[:, repeats] = False
            yield repeats, i


def _flag_repeated_passages(
    query: np.ndarray,
    query_offsets: np.ndarray,
    source: np.ndarray,
    lag: int,
    passages: "Passages",
) -> np.ndarray:
    """Flag the query passages that repeat a passage of ``source``, which starts ``lag`` earlier."""
    width = passages.width
    slack = passages.slack
    reach = passages.reach
    vocab, shingle_ids = np.unique(np.concatenate([query, source]), return_inverse=True)
    source_offsets = np.arange(len(source) - reach + 1)
    query_sets, source_sets = (
        _build_membership_matrix(shingle_ids, starts, width, len(vocab)).astype(
            np.float32
        )
        for starts in (query_offsets, len(query) + slack + source_offsets)
    )
    overlap = (query_sets @ source_sets.T).astype(np.float64)
    similarity = overlap / (
        query_sets.sum(axis=1)[:, None] + source_sets.sum(axis=1) - overlap
    )
    rows, source_offsets = np.nonzero(similarity >= passages.threshold)
    distances = lag + query_offsets[rows] - source_offsets
    is_match = distances >= passages.words

    # Sort by (n-gram, position) so an endpoint's occurrences in a position range are contiguous.
    occurrences = np.sort(shingle_ids[len(query) :] << 32 | np.arange(len(source)))
    for endpoint in (0, width - 1):
        lower = shingle_ids[query_offsets[rows] + endpoint] << 32 | source_offsets
        upper = lower + np.minimum(distances + slack, reach)
        is_match &= occurrences.searchsorted(lower) < occurrences.searchsorted(upper)
    return np.bincount(rows[is_match], minlength=len(query_offsets)) > 0


def _get_unmatched_intervals(
    intervals: DataFrame, matches: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return the intervals whose anchor is in ``postings``, with matched passages removed."""
    matched_starts = matches.groupBy("excerpt").agg(collect_list("start").alias("done"))
    unmatched = expr(
        "filter(wanted, w -> done IS NULL OR NOT array_contains(done, w.start))"
    )
    df = _filter_by_anchors(intervals, postings).join(matched_starts, "excerpt", "left")
    return df.withColumn("wanted", unmatched).filter("size(wanted) > 0").drop("done")
