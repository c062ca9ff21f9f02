import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, xxhash64

from lendlake.llm import batches, bloom
from lendlake.llm.arrays import Words, find_covered_spans
from lendlake.llm.corpus import Corpus
from lendlake.llm.intervals import covered
from tests.llm.support import EDGE_CASE_ROWS, sort_rows, plan_of, rows_of


@given(st.lists(st.text(" \n\u00a0\u3000aAéÉ🙂\0") | st.text(), min_size=1))
def test_word_spans_match_str_split_and_hashes_are_case_insensitive(texts):
    words, word_hashes = Words.of(texts), {}
    for row, text in enumerate(texts):
        spans = zip(words.starts[row], words.ends[row], strict=True)
        assert [text[start:end] for start, end in spans] == text.split()
        word_hashes |= zip(text.split(), words.hashes[row], strict=True)
    filtered = {
        word: value
        for word, value in word_hashes.items()
        if set(word) <= set("aAéÉ🙂\0")
    }
    pairs = {(word.lower(), value) for word, value in filtered.items()}
    assert (
        len(pairs) == len(set(filtered.values())) == len(set(map(str.lower, filtered)))
    )


def test_chunks_are_size_bounded_and_cover_all_rows(monkeypatch):
    monkeypatch.setattr(batches, "PIECE_BYTES", 10)
    texts = [None, "", "abcd", "abcdé", "x" * 50, "ab", "abcdefgh", None]
    chunks = [
        texts[chunk_slice] for chunk_slice in batches.iter_chunk_slices(pa.array(texts))
    ]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[1:]) <= 10 for chunk in chunks)


def test_replaces_invalid_utf8_bytes(spark):
    # The malformed text is synthetic.
    text_col = batches.apply_text_udf(pa.array, "string", expr("string(X'61FF62')"))
    assert spark.range(1).select(text_col).first()[0] == "a\ufffdb"


@pytest.mark.parametrize("depth", [1, 3])
def test_sweep_line_finds_maximal_spans_with_minimum_coverage_depth(spark, depth):
    rng = random.Random(depth)
    starts = [(rng.randrange(5), rng.randrange(60)) for _ in range(150)]
    intervals = [(key, start, start + rng.randint(1, 6)) for key, start in starts]
    counts = Counter(
        (key, pos) for key, start, end in intervals for pos in range(start, end)
    )
    spans = rows_of(
        covered(
            spark.createDataFrame(intervals, "key int, start int, end int"), depth=depth
        )
    )
    points = [(key, pos) for key, start, end in spans for pos in range(start, end)]
    assert sorted(points) == sorted(
        point for point, count in counts.items() if count >= depth
    )
    assert not {(key, end) for key, _, end in spans} & set(points)
    assert sort_rows(
        np.transpose(find_covered_spans(*np.transpose(intervals), depth)).tolist()
    ) == [list(row) for row in spans]


@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5))
def test_rebatching_splits_at_group_boundaries(keys, batch_size):
    table = pa.table({"key": pa.array(keys, pa.int64())})
    rebatched = [
        batch["key"].to_pylist()
        for batch in batches.rebatch_by_group(table.to_batches(batch_size), "key")
    ]
    assert sum(rebatched, []) == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))
    assert all(len(batch) < batch.count(batch[0]) + batch_size for batch in rebatched)


@pytest.mark.parametrize(("limit", "words"), [(1 << 20, 0), (0, 0), (0, 1), (0, 100)])
def test_annotations_are_broadcast_only_within_size_limit(
    odd_docs, settings, monkeypatch, limit, words
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr("lendlake.llm.corpus.MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(bloom, "MAX_WORDS", words)
    corpus = Corpus(odd_docs)
    lengths_df = (
        corpus.texts()
        .filter("text != ''")
        .selectExpr("key", "length(text) AS n")
        .distinct()
    )
    annotated_df = corpus.annotated(
        lengths_df, lambda annotation: {"score": annotation["n"]}
    )
    expected = sort_rows(
        (doc_id, len(text) if text else None) for doc_id, text in EDGE_CASE_ROWS
    )
    assert rows_of(annotated_df, "doc_id", "score") == expected
    assert rows_of(corpus.without(lengths_df), "doc_id") == [(1,), (2,), (None,)]
    assert (
        corpus.without(lengths_df).columns == odd_docs.columns == annotated_df.columns
    )
    non_empty_rows = sort_rows({row for row in EDGE_CASE_ROWS if row[1]})
    assert rows_of(corpus.texts_of(lengths_df), "doc_id", "text") == non_empty_rows
    assert ("Broadcast" in plan_of(annotated_df)) == bool(limit or words)
    assert ("SortMergeJoin" in plan_of(annotated_df)) != bool(limit)


@pytest.mark.parametrize(
    ("members", "most_passing"),
    [(0, 0), (500, 0.01), (4000, 0.06), (16_000, 0.55), (16_001, 1)],
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positive_rate(
    spark, monkeypatch, members, most_passing
):
    monkeypatch.setattr(bloom, "MAX_WORDS", 500)
    df = spark.range(40_000).selectExpr("id", "xxhash64(id) AS key")
    splits = bloom.split_by_membership(df, df.filter(f"id < {members}"), "key")
    candidate_ids, absent_ids = (
        [row[0] for row in rows_of(split_df, "id")] for split_df in splits
    )
    assert sorted(candidate_ids + absent_ids) == list(range(40_000))
    assert candidate_ids[:members] == list(range(members))
    assert len(candidate_ids) - members <= most_passing * (40_000 - members)


def test_distinguishes_documents_with_unique_ids_despite_hash_collision(docs):
    colliding_df = docs([(1, "dropped!"), (-4611772812217141222, "innocent")])
    assert colliding_df.select(xxhash64("doc_id", "text")).distinct().count() == 1
    corpus = Corpus(colliding_df)
    assert rows_of(corpus.without(corpus.texts().filter("doc_id = 1")), "text") == [
        ("innocent",)
    ]
