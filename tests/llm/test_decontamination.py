from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from lendlake.crosscheck import statements
from lendlake.llm import queries
from lendlake.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_contamination,
    tokenize_words,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    TEXT,
    expected_benchmark_hits,
    tokenize_benchmark_text,
    sort_rows,
    plan_of,
    generate_text,
    rows_of,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
BENCHMARK_ITEM = generate_text(20, seed=10)


@pytest.fixture
def benchmark_of(docs):
    return lambda items: Benchmark.of(docs(items), id_column="doc_id")


def test_report_matches_reference_sql(spark, sample_dir, sample_db):
    expected = sample_db.sql(statements()["benchmark_overlap"]).fetchall()
    assert any(row[-1] for row in expected)
    assert rows_of(queries.benchmark_overlap(spark, sample_dir)) == sort_rows(expected)


@pytest.mark.parametrize("hashes_per_scan", [1000, 6])
def test_finds_all_occurrences_of_long_and_short_items(
    docs, benchmark_of, hashes_per_scan
):
    words = BENCHMARK_ITEM.split()
    items = [
        (1, BENCHMARK_ITEM),
        (2, " ".join(words[3:16])),
        (3, "Ja"),
        (4, "so-so, 42"),
        (5, "!?"),
    ]
    items += [(6, None), (None, "no id"), (1, BENCHMARK_ITEM)]
    texts = [
        f"{generate_text(offset, seed=offset)} {BENCHMARK_ITEM}"
        for offset in (0, 236, 243, 244, 255, 256, 500)
    ]
    texts += [
        ", ".join(words).title(),
        " ".join(words[:12]),
        "ja JA jä",
        "so so so 42",
        "No ID",
    ]
    rows = list(enumerate(texts))
    benchmark = replace(benchmark_of(items), hashes_per_scan=hashes_per_scan)
    result_df = find_contamination(docs(rows), benchmark)
    assert rows_of(result_df, *RESULT_COLUMNS) == expected_benchmark_hits(rows, items)


def test_five_percent_overlap_counts_as_contaminated(docs, benchmark_of):
    rows = [
        (num_clean, f"{BENCHMARK_ITEM} {generate_text(num_clean, seed=0)}")
        for num_clean in (380, 381)
    ]
    assert (
        rows_of(drop_contaminated(docs(rows), benchmark_of([(1, BENCHMARK_ITEM)])))
        == rows[1:]
    )


def test_removes_matched_words_from_text(docs, benchmark_of):
    text = f"  Keep, é: {BENCHMARK_ITEM}. This TOO; {BENCHMARK_ITEM}"
    result_df = find_contamination(
        docs([(1, text), (2, "Clean.")]), benchmark_of([(1, BENCHMARK_ITEM)])
    )
    assert rows_of(result_df, "doc_id", "hit_spans", "clean_text") == [
        (1, [(2, 22), (24, 44)], "  Keep, é: This TOO; "),
        (2, [], "Clean."),
    ]


def test_handles_edge_case_rows(odd_docs, docs, benchmark_of):
    items = [(1, TEXT[:200]), (2, LONG_TEXT[-300:])]
    benchmark = benchmark_of(items)
    result_df = find_contamination(odd_docs, benchmark)
    assert rows_of(result_df, *RESULT_COLUMNS) == expected_benchmark_hits(
        EDGE_CASE_ROWS, items
    )
    clean_df = drop_contaminated(odd_docs, benchmark)
    assert clean_df.columns == odd_docs.columns
    assert rows_of(clean_df, "doc_id", "text") == sort_rows(
        row for row in EDGE_CASE_ROWS if row[1] != TEXT
    )
    assert find_contamination(docs([]), benchmark).collect() == []
    assert drop_contaminated(odd_docs, benchmark_of([])).count() == len(EDGE_CASE_ROWS)


def test_tokenization_splits_on_delimiters_instead_of_extracting_matches(
    docs, benchmark_of
):
    docs_df = docs([(1, BENCHMARK_ITEM)])
    counts_df = find_contamination(docs_df, benchmark_of([(1, BENCHMARK_ITEM)])).select(
        "n_words"
    )
    for plan in map(plan_of, (counts_df, docs_df.select(tokenize_words(col("text"))))):
        assert "regexp_extract_all" not in plan
        assert r"[\x00\x01\x02" in plan


def test_tokenization_splits_on_and_lowercases_only_ascii(spark, benchmark_of):
    # Synthetic input: every character up to U+017F, plus invalid UTF-8 bytes.
    texts = [f"{char}A{char}b{char * 2}".encode() for char in map(chr, range(0x180))]
    texts += [
        b"",
        b" ?! ",
        "ΟΔΟΣ\u2028İ 🙂\u3000K".encode(),
        b"A\xff b\xe2\x82 \x80,\xc3",
        None,
    ]
    docs_df = spark.createDataFrame(enumerate(texts), "doc_id bigint, text binary")
    result_df = find_contamination(docs_df, benchmark_of([(1, "a b")]))
    result_df = result_df.withColumn(
        "words", tokenize_words(col("text").cast("string"))
    )
    tokenized = [
        tokenize_benchmark_text(text.decode(errors="replace")) for text in texts[:-1]
    ]
    assert rows_of(result_df, "doc_id", "words", "n_words", "contaminated") == [
        *(
            (doc_id, words, len(words), words == ["a", "b"])
            for doc_id, words in enumerate(tokenized)
        ),
        (len(tokenized), None, 0, False),
    ]
