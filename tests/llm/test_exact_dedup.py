from collections import Counter

import pytest

from lendlake.crosscheck import statements
from lendlake.llm import exact_dedup, queries
from lendlake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    build_hash_directory,
)
from tests.llm.support import TEXT, sort_rows, generate_text, rows_of

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_report_matches_reference_sql(spark, sample_dir, sample_db):
    expected = sample_db.sql(statements()["exact_copies"]).fetchall()
    assert rows_of(queries.exact_copies(spark, sample_dir)) == sort_rows(expected)


def test_normalizes_only_ascii_whitespace_runs(docs):
    texts = ["a b", "a\t\r\n\x0b\x0c b", "a\nb", "a b ", "A b", "a\u00a0b", "a b\n\n"]
    actual = rows_of(
        find_exact_duplicates(docs(list(enumerate(texts)))), "doc_id", "keep_id"
    )
    assert [keep_id for _, keep_id in actual] == [0, 0, 0, 3, 4, 5, 3]


@pytest.mark.parametrize("hash_bits", [64, 3])
def test_bucket_splits_overflow_pages_and_hash_collisions_do_not_affect_results(
    docs, hash_bits
):
    groups = [0 if i % 3 == 0 else i % 70 for i in range(300)]
    rows = [(i, generate_text(20, seed=group)) for i, group in enumerate(groups)]
    result_df = find_exact_duplicates(
        docs(rows), bucket_bytes=2000, hash_bits=hash_bits
    )
    assert rows_of(result_df, *RESULT_COLUMNS) == [
        (i, groups.index(group), groups.count(group), i == groups.index(group))
        for i, group in enumerate(groups)
    ]


def test_shuffles_only_texts_that_share_a_hash(docs, monkeypatch):
    captured = []
    original_entries = exact_dedup._entries
    monkeypatch.setattr(
        exact_dedup,
        "_entries",
        lambda texts, index: captured.append(texts) or original_entries(texts, index),
    )
    find_exact_duplicates(docs([(1, "a b"), (2, "a  b"), (3, "c"), (4, "d"), (4, "d")]))
    expected = [(1, "a b"), (2, "a b"), (3, None), (4, "d"), (4, "d")]
    assert rows_of(captured[0], "doc_id", "text") == expected


def test_directory_doubles_for_dense_hash_ranges_and_duplicates_only_add_pages(spark):
    dense_rows = [(i << 56, 100) for i in range(32)]
    duplicate_rows = [(-1, 100)] * 40
    directory = build_hash_directory(
        spark.createDataFrame(dense_rows + duplicate_rows, "hash long, bytes long"), 800
    )
    slots = rows_of(directory.slots)
    assert (
        [slot for slot, *_ in slots]
        == list(range(1 << directory.depth))
        == list(range(32))
    )
    buckets = Counter(slot[1:] for slot in slots)
    split_buckets = [(bucket, 5, 1) for bucket in range(4)]
    assert list(buckets) == [
        *split_buckets,
        (4, 3, 1),
        (8, 2, 1),
        (16, 2, 1),
        (24, 2, 5),
    ]
    assert all(count == 1 << 5 - depth for (_, depth, _), count in buckets.items())


def test_handles_edge_case_rows(odd_docs, docs):
    assert rows_of(find_exact_duplicates(odd_docs), *RESULT_COLUMNS) == sort_rows(
        [
            *[(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False)],
            *[(4, 4, 4, True), (4, 4, 4, True), (5, 4, 4, False), (None, 4, 4, False)],
            *((doc_id, doc_id, 1, True) for doc_id in (3, 6, 6, None, 7, 8, -9)),
        ]
    )
    assert find_exact_duplicates(docs([])).collect() == []


def test_deduplication_keeps_one_complete_row_per_text(odd_docs, docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert [row[0] for row in rows_of(deduped_df, "doc_id")] == [
        -9,
        1,
        3,
        4,
        6,
        6,
        7,
        8,
        None,
    ]
    duplicates_df = docs([(1, TEXT)], source="b").union(docs([(1, TEXT)], source="a"))
    assert rows_of(drop_exact_duplicates(duplicates_df)) == [(1, TEXT, "a")]
