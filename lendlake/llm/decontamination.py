"""Detect and remove benchmark contamination in a training corpus.

The benchmark's n-gram hashes are broadcast, and every sliding window of training words is checked
against them during the scan. Only hash matches are shuffled, and each is verified word by word.

The implementation uses only DataFrame operations, so no Python runs on the executors.
"""

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from lendlake.functions.sql import exprs
from lendlake.llm.corpus import Corpus, array_or_empty
from lendlake.llm.intervals import merge_intervals
from lendlake.operators.joins import MAX_BROADCAST_HASHES, lookup_join
from lendlake.sources.folders import materialize

NGRAM_WORDS = 13
CONTAMINATION_THRESHOLD = 0.05

# All non-alphanumeric ASCII characters. Java's regex engine matches individually listed characters
# with one table lookup, but tests ranges sequentially, which is several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
# A full window is hashed only if its first few words match the prefix of some n-gram.
_PREFIX_WORDS = 3
# Texts are scanned in overlapping segments so that no intermediate row holds a long text.
_SEGMENT_WORDS = 256


def tokenize_words(text: Column) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return _split_raw_words(translate(text, ascii_uppercase, ascii_lowercase))


def _split_raw_words(text: Column) -> Column:
    return array_remove(split(text, f"[{_SEPARATORS}]+"), "")


@dataclass(frozen=True)
class Benchmark:
    """The distinct n-grams of a benchmark's test items, materialized as ``(ngram, item_ids)``.

    If there are more than ``hashes_per_scan``, they are split into shards of about that size and
    the corpus is scanned once per shard, which bounds the broadcast size.
    """

    ngrams: DataFrame
    hashes_per_scan: int = MAX_BROADCAST_HASHES

    @classmethod
    def of(
        cls,
        items_df: DataFrame,
        *,
        id_column: str = "item_id",
        text_column: str = "text",
        ngram_words: int = NGRAM_WORDS,
    ) -> "Benchmark":
        """Build a benchmark from each item's n-grams of ``ngram_words`` words.

        A shorter item yields a single n-gram, and an item with no words yields none. Items with a
        null id are still matched but never appear in ``item_ids``.
        """
        words_df = items_df.select(
            col(id_column), tokenize_words(col(text_column).cast("string"))
        )
        starts_expr = f"sequence(1, greatest(size(words) - {ngram_words - 1}, 1))"
        ngrams_expr = f"explode(transform({starts_expr}, i -> slice(words, i, {ngram_words}))) AS ngram"
        nonempty_df = words_df.toDF("item_id", "words").filter("size(words) > 0")
        item_ids = collect_set("item_id").alias("item_ids")
        return cls(
            materialize(
                nonempty_df.selectExpr("item_id", ngrams_expr)
                .groupBy("ngram")
                .agg(item_ids)
            )
        )

    def occurrences(self, corpus: Corpus) -> DataFrame:
        """Return ``(key, n_words, start, end, item_ids)`` for each verified n-gram match."""
        stats_exprs = exprs("count(*)", "min(size(ngram))", "max(size(ngram))")
        count, min_length, max_length = (
            stat or 1 for stat in self.ngrams.agg(*stats_exprs).first()
        )
        width = min(_PREFIX_WORDS, min_length)
        positions_df = _explode_word_positions(corpus, max_length).withColumn(
            "opening", _hash_prefix("segment", width)
        )
        hashed_df = self.ngrams.selectExpr("*", "0 AS at", "size(ngram) AS length")
        hashed_df = hashed_df.withColumns(
            {"opening": _hash_prefix("ngram", width), "hash": xxhash64("ngram")}
        )
        n_shards = -(-count // self.hashes_per_scan)
        shards = (
            hashed_df.filter(f"pmod(hash, {n_shards}) = {i}") for i in range(n_shards)
        )
        return reduce(
            DataFrame.union,
            (materialize(_match_ngrams(positions_df, shard)) for shard in shards),
        )


def _explode_word_positions(corpus: Corpus, max_length: int) -> DataFrame:
    """Return one row per word, at index ``at`` of a ``segment`` that covers all its windows."""
    words_df = corpus.texts().select(
        "key", explode(array(tokenize_words(col("text")))).alias("words")
    )
    starts_expr = f"sequence(1, greatest(size(words), 1), {_SEGMENT_WORDS})"
    segments_expr = f"transform({starts_expr}, i -> slice(words, i, {_SEGMENT_WORDS + max_length - 1}))"
    return (
        words_df.selectExpr(
            "key", "size(words) AS n_words", f"{segments_expr} AS segments"
        )
        .selectExpr("key", "n_words", "posexplode_outer(segments) AS (number, segment)")
        .selectExpr(
            "*", f"posexplode(slice(segment, 1, {_SEGMENT_WORDS})) AS (at, word)"
        )
    )


def _hash_prefix(words_col: str, width: int) -> Column:
    return xxhash64(*(get(words_col, col("at") + offset) for offset in range(width)))


def _match_ngrams(positions_df: DataFrame, ngrams_df: DataFrame) -> DataFrame:
    prefixes_df = broadcast(ngrams_df.select("opening", "length").distinct())
    windows_df = positions_df.join(prefixes_df, "opening").selectExpr(
        "key",
        "n_words",
        f"number * {_SEGMENT_WORDS} + at AS start",
        "slice(segment, at + 1, length) AS ngram",
    )
    hashes_df = broadcast(ngrams_df.select("hash"))
    candidates_df = windows_df.join(
        hashes_df, xxhash64("ngram") == col("hash"), "left_semi"
    ).distinct()
    verified_df = lookup_join(
        candidates_df, ngrams_df.select("ngram", "item_ids"), ["ngram"], "inner"
    )
    return verified_df.selectExpr(
        "key", "n_words", "start", "start + size(ngram) AS end", "item_ids"
    )


def _compute_contamination(
    corpus: Corpus, benchmark: Benchmark, threshold: float
) -> DataFrame:
    matches_df = benchmark.occurrences(corpus)
    doc_stats_df = matches_df.groupBy("key").agg(
        expr("max(n_words) AS n_words"),
        expr("sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"),
    )
    overlap_df = merge_intervals(matches_df).join(doc_stats_df, "key")
    return overlap_df.withColumn(
        "contaminated", col("length") / col("n_words") >= threshold
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark: Benchmark,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = CONTAMINATION_THRESHOLD,
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark.

    ``n_words`` is the word count and ``n_hit`` is the number of words covered by an n-gram match.
    ``hit_spans`` lists those words as ``(start, end)`` ranges, and ``item_ids`` lists the matching
    benchmark items. ``clean_text`` omits the matched words and their trailing separators.
    ``contaminated`` is true if the fraction of matched words is at least ``threshold``.

    Null and empty texts have no words and are clean, as is every text if the benchmark is empty.
    Texts are scanned in full regardless of length. Ids may be null, duplicate rows get identical
    results, and empty input produces empty output. Existing columns with these names are replaced.
    """
    corpus = Corpus(docs_df, id_column, text_column)
    return corpus.annotated(
        _compute_contamination(corpus, benchmark, threshold),
        lambda overlap: {
            "n_words": size(_split_raw_words(corpus.text)).cast("bigint"),
            "n_hit": coalesce(overlap["length"], lit(0)),
            "hit_spans": array_or_empty(overlap["spans"]),
            "item_ids": array_or_empty(overlap["item_ids"]),
            "contaminated": coalesce(overlap["contaminated"], lit(False)),
            "clean_text": _remove_word_spans(corpus.text, overlap["spans"]),
        },
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark: Benchmark,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = CONTAMINATION_THRESHOLD,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, leaving the rest unchanged."""
    corpus = Corpus(docs_df, id_column, text_column)
    return corpus.without(
        _compute_contamination(corpus, benchmark, threshold).filter("contaminated")
    )


def _remove_word_spans(text: Column, spans: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        slices = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return array_join(flatten(slices), "")

    leading_separators = regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    words = regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    # Wrap the words in a one-element array so the text is split once rather than once per span.
    remaining_text = transform(array(words), join_remaining_words)[0]
    return when(spans.isNull(), text).otherwise(
        concat(leading_separators, remaining_text)
    )
