import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendlake.llm import queries
from lendlake.llm.arrays import Ragged
from lendlake.llm.line_dedup import remove_repeated_lines, winnow, fingerprint_lines
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sorted_distinct_documents,
    sort_rows,
    generate_text,
    rows_of,
)

RESULT_COLUMNS = ("doc_id", "removed_lines", "text")


def reference_line_dedup(rows, min_run=3):
    seen, results = set(), {}
    for doc_id, text in sorted_distinct_documents(rows):
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        duplicate_indices = set()
        for window in zip(
            *(nonblank_indices[i:] for i in range(min_run)), strict=False
        ):
            content = tuple(lines[i].strip() for i in window)
            duplicate_indices.update(window if content in seen else ())
            seen.add(content)
        output_parts, keep_line = [], True
        for i, line in enumerate(lines):
            keep_line = i not in duplicate_indices if line.strip() else keep_line
            output_parts += [line, "\n" * (i < len(lines) - 1)] * keep_line
        results[doc_id, text] = (doc_id, len(duplicate_indices), "".join(output_parts))
    return sort_rows(results[doc_id, text or ""] for doc_id, text in rows)


@given(st.lists(st.lists(st.integers(0, 5)), min_size=1), st.integers(1, 4))
def test_winnowing_selects_rightmost_minimum_per_window(rows, window):
    hashes = Ragged.of_lengths(np.array(sum(rows, []), np.int64), list(map(len, rows)))
    selected = winnow(hashes, window)
    for i, row in enumerate(rows):
        windows = (
            range(start, start + window) for start in range(len(row) - window + 1)
        )
        expected = {min(reversed(indices), key=row.__getitem__) for indices in windows}
        assert selected[i].tolist() == sorted(expected)


def test_removes_entire_duplicate_run_and_keeps_shorter_runs(docs):
    rows = [(1, "a\nb\nc\nd"), (2, "x\n a\n\nb\r\nc\nd\ny"), (3, "a\nb\nz\nc\nd")]
    assert rows_of(
        remove_repeated_lines(docs(rows)), *RESULT_COLUMNS, "removed_spans"
    ) == [
        (1, 0, rows[0][1], []),
        (2, 4, "x\ny", [(2, 13)]),
        (3, 0, rows[2][1], []),
    ]


@pytest.mark.parametrize("min_run", [1, 2, 3, 5])
def test_dedup_of_high_frequency_lines_matches_reference(docs, min_run):
    rng = random.Random(min_run)
    lines = [*"abcdé", "", " a "]
    rows = [
        (i, "\n".join(rng.choices(lines, k=rng.randint(0, 30)))) for i in range(150)
    ]
    deduped_df = remove_repeated_lines(docs(rows), min_run=min_run)
    assert rows_of(deduped_df, *RESULT_COLUMNS) == reference_line_dedup(rows, min_run)


def test_detects_entire_long_run_with_fewer_fingerprints_than_lines(docs):
    run = generate_text(2000, seed=0)
    (lines,) = fingerprint_lines([run], window=3).to_pylist()
    assert len(lines["fingerprinted"]) < 0.6 * len(lines["hashes"]) == 0.6 * 200
    deduped_df = remove_repeated_lines(docs([(1, run), (2, f"before\n{run}\nafter")]))
    assert rows_of(deduped_df, *RESULT_COLUMNS) == [
        (1, 0, run),
        (2, 200, "before\nafter"),
    ]


@pytest.mark.parametrize("min_run", [1, 3])
def test_handles_edge_case_rows(odd_docs, docs, min_run):
    deduped_df = remove_repeated_lines(odd_docs, min_run=min_run)
    assert deduped_df.columns == [*odd_docs.columns, "removed_lines"]
    assert rows_of(deduped_df, *RESULT_COLUMNS) == reference_line_dedup(
        EDGE_CASE_ROWS, min_run
    )
    assert remove_repeated_lines(docs([]), min_run=min_run).collect() == []


def test_report_matches_sequential_reference(spark, sample_dir, sample_texts):
    report_df = queries.repeated_lines(spark, sample_dir)
    assert rows_of(report_df, *RESULT_COLUMNS) == reference_line_dedup(
        sample_texts, min_run=1
    )


def test_report_deduplicates_single_lines_pairs_and_short_documents(
    spark, docs, tmp_path
):
    rows = [(1, "a\nb\nc"), (2, "x\nb\ny"), (3, "a\nb\nz"), (4, "c"), (5, "q\nr\nq")]
    docs(rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows_of(queries.repeated_lines(spark, str(tmp_path)), *RESULT_COLUMNS) == [
        (1, 0, "a\nb\nc"),
        (2, 1, "x\ny"),
        (3, 2, "z"),
        (4, 1, ""),
        (5, 1, "q\nr\n"),
    ]
