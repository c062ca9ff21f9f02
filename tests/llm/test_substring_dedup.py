import random
import re
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from lendlake.llm import passage_search, queries, window_votes
from lendlake.llm.arrays import Ragged
from lendlake.llm.compact_windows import build_compact_windows
from lendlake.llm.corpus import Corpus
from lendlake.llm.substring_dedup import Passages, remove_repeated_passages
from tests.llm.support import (
    LONG_TEXT,
    TEXT,
    replace_words,
    jaccard,
    generate_text,
    rows_of,
    shingles,
)


def cartesian_nodes(row, left, right, width):
    if right - left < width:
        return []
    centre = min(range(left, right), key=row.__getitem__)
    left_nodes = cartesian_nodes(row, left, centre, width)
    right_nodes = cartesian_nodes(row, centre + 1, right, width)
    return [*left_nodes, (left, centre, right), *right_nodes]


@given(
    st.lists(st.lists(st.integers(-4, 9), max_size=60), min_size=1), st.integers(1, 9)
)
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(rows, width):
    hashes = Ragged.of_lengths(
        np.array(sum(rows, []), np.int64) << 32, list(map(len, rows))
    )
    windows = build_compact_windows(hashes, width)
    assert list(
        zip(windows.rows, windows.lefts, windows.centres, windows.rights, strict=True)
    ) == [
        (i, *node)
        for i, row in enumerate(rows)
        for node in cartesian_nodes(row, 0, len(row), width)
    ]
    starts = [
        start
        for span in zip(*windows.passage_starts(width), strict=True)
        for start in range(*span)
    ]
    assert starts == [start for row in rows for start in range(len(row) - width + 1)]
    bounded_windows = build_compact_windows(hashes, width, reach=width)
    assert np.array_equal(
        bounded_windows.passage_starts(width), windows.passage_starts(width)
    )
    assert np.array_equal(
        *(np.minimum(w.ties, w.centres + width) for w in (bounded_windows, windows))
    )


def test_single_repeated_word_yields_one_window_per_hash_function():
    windows = Passages().windows(["la " * 10_000])
    assert windows[2:].T.tolist() == [[-1, 0, 9951]] * 4


def test_votes_are_independent_of_bucketing_and_skew_handling(docs, monkeypatch):
    rng = random.Random(0)
    fragments = [
        *(generate_text(rng.randint(20, 70), seed) for seed in range(30)),
        "la " * 60,
    ]
    rows = [(i, " ".join(rng.choices(fragments, k=i % 4))) for i in range(60)]
    corpus, results = Corpus(docs(rows)), []
    for probe_interval, bucket_bytes in ((1 << 40, 1 << 30), (2, 1000)):
        monkeypatch.setattr(window_votes, "PROBE_ONE_IN", probe_interval)
        monkeypatch.setattr(window_votes, "BUCKET_TEXT_BYTES", bucket_bytes)
        spans_df = window_votes.find_candidate_spans(corpus, Passages())
        source_expr = "IF(kind = 'sourced', array(source, shift), NULL) AS source"
        results.append(
            rows_of(spans_df, "position", "kind", "start", "end", source_expr)
        )
    assert results[0] == results[1]
    assert {row[1] for row in results[0]} == {"sourced", "shared", "later", "suspected"}


def find_removed_words(text, spans):
    words = re.finditer(r"\S+", text)
    return {
        i
        for i, word in enumerate(words)
        if any(a <= word.start() < b for a, b in spans)
    }


def find_duplicate_words(rows, length):
    """Return each document's word indices in passages that exactly duplicate an earlier one."""
    first_occurrences, duplicates = {}, {}
    for doc_id, text in sorted(rows):
        words, duplicates[doc_id] = text.lower().split(), set()
        for i in range(len(words) - length + 1):
            first = first_occurrences.setdefault(
                " ".join(words[i : i + length]), (doc_id, i)
            )
            if first <= (doc_id, i - length):
                duplicates[doc_id].update(range(i, i + length))
    return duplicates


def find_near_duplicate_words(rows):
    """Return each document's word indices in exact or near duplicates of any earlier passage."""
    inverted_index, duplicates = defaultdict(list), {}
    for doc_id, text in sorted(rows):
        words, duplicates[doc_id] = text.lower().split(), set()
        ngrams = [" ".join(words[i : i + 5]) for i in range(len(words) - 4)]
        for i in range(len(words) - 49):
            passage_ngrams = set(ngrams[i : i + 46])
            for source_id, j, source_ngrams in inverted_index[ngrams[i]]:
                if source_id == doc_id:
                    if j + 50 > i:
                        continue
                    source_ngrams = ngrams[:i]
                boundaries_match = {ngrams[i], ngrams[i + 45]} <= set(
                    source_ngrams[max(j - 5, 0) : j + 51]
                )
                if (
                    boundaries_match
                    and jaccard(passage_ngrams, set(source_ngrams[j : j + 46])) >= 0.8
                ):
                    duplicates[doc_id].update(range(i, i + 50))
                    break
            for ngram in set(ngrams[max(i - 5, 0) : i + 51]):
                inverted_index[ngram].append((doc_id, i, ngrams))
    return duplicates


def recall(docs, rows):
    """Return the fraction of duplicate words removed, asserting there are no false positives."""
    spans = dict(
        rows_of(remove_repeated_passages(docs(rows)), "doc_id", "removed_spans")
    )
    removed_by_doc = {
        doc_id: find_removed_words(text, spans[doc_id]) for doc_id, text in rows
    }
    expected = find_near_duplicate_words(rows)
    assert all(
        removed <= expected[doc_id] for doc_id, removed in removed_by_doc.items()
    )
    return sum(map(len, removed_by_doc.values())) / sum(map(len, expected.values()))


def test_removes_duplicates_of_at_least_fifty_words_and_keeps_surrounding_text(docs):
    rows = []
    for length in (49, 50, 51, 200):
        passage = generate_text(length, seed=length)
        rows += [
            (length, f"{generate_text(30, -1 - length)} {passage} one"),
            (1000 + length, f"Start\n{passage} end."),
        ]
    deduped = rows_of(
        remove_repeated_passages(docs(rows)), "doc_id", "text", "source_ids"
    )
    assert deduped == [
        (
            (doc_id, "Start\n end.", [doc_id - 1000])
            if doc_id >= 1050
            else (doc_id, text, [])
        )
        for doc_id, text in sorted(rows)
    ]


def test_removes_passages_with_one_word_substituted_inserted_or_deleted(docs):
    rows = []
    for seed in range(150):
        words = generate_text(80, seed).split()
        replacement = [["changed"], ["added", words[40]], []][seed % 3]
        variant = " ".join([*words[:40], *replacement, *words[41:]])
        rows += [
            (seed, " ".join(words)),
            (1000 + seed, f"{generate_text(20, 500 + seed)} {variant} end"),
        ]
    assert not any(find_duplicate_words(rows, 50).values())
    spans = dict(
        rows_of(remove_repeated_passages(docs(rows)), "doc_id", "removed_spans")
    )
    removed_by_doc = [
        find_removed_words(text, spans[doc_id])
        for doc_id, text in rows
        if doc_id >= 1000
    ]
    assert sum(map(bool, removed_by_doc)) >= 0.97 * len(removed_by_doc)
    assert sum(map(len, removed_by_doc)) >= 0.9 * 80 * len(removed_by_doc)
    assert all(removed <= set(range(20, 101)) for removed in removed_by_doc)
    assert not any(spans[seed] for seed in range(150))


def test_finds_near_duplicate_source_despite_earlier_variants(docs):
    rows = []
    for seed in range(300):
        words = generate_text(60, seed).split()
        source = " ".join(words)
        replacement = [["changed"], ["added", words[30]], []][seed % 3]
        rows += [
            (seed, " ".join([*words[:40], generate_text(20, 500 + seed)])),
            (1000 + seed, replace_words(source, 15, 45)),
            (2000 + seed, source),
            (3000 + seed, " ".join([*words[:30], *replacement, *words[31:]])),
        ]
    # Give one passage more earlier variants than fit in a single tile.
    rows += [
        (-i, replace_words(generate_text(60, 0), 15, 45, tag=f"v{i}"))
        for i in range(1, 100)
    ]
    assert recall(docs, rows) >= 0.97


def test_finds_sources_among_many_variants_with_recurring_edits(docs):
    rng = random.Random(0)
    text = generate_text(70, seed=0)
    edits = (rng.sample(range(0, 70, 3), rng.randint(1, 4)) for _ in range(80))
    rows = [
        (i, replace_words(text, *indices, tag=rng.choice("abc")))
        for i, indices in enumerate(edits)
    ]
    assert recall(docs, rows) >= 0.97


def test_keeps_first_occurrence_of_passage_repeated_within_document(docs):
    below_min, at_min, above_min = (
        generate_text(length, seed=length) for length in (49, 50, 70)
    )
    texts = [
        f"{below_min} {below_min}",
        f"{at_min} {at_min}",
        f"{above_min} and {above_min} end",
    ]
    rows = list(enumerate([*texts, "la " * 99, "lo " * 2000]))
    assert rows_of(
        remove_repeated_passages(docs(rows)), "doc_id", "text", "source_ids"
    ) == [
        (*rows[0], []),
        (1, f"{at_min} ", [1]),
        (2, f"{above_min} and  end", [2]),
        (*rows[3], []),
        (4, "lo " * 50 + " ", [4]),
    ]


def test_removes_near_duplicates_within_document(docs):
    rows = []
    for seed in range(200):
        source = generate_text(50 if seed % 10 == 0 else 70, seed)
        variant = replace_words(source, 10, 40, tag="older") if seed % 3 == 0 else ""
        rows.append((seed, f"{variant} {source} {replace_words(source, 25)}"))
    assert recall(docs, rows) >= 0.97


def test_keeps_passages_below_similarity_threshold(docs):
    rows = [(1, TEXT), (2, replace_words(TEXT, *range(0, 120, 20)))]
    assert rows_of(remove_repeated_passages(docs(rows)), "doc_id", "text") == rows


def test_removes_all_exact_duplicates_in_texts_with_shared_fragments(docs):
    rng = random.Random(0)
    fragments = [
        *(generate_text(rng.randint(1, 7), seed) for seed in range(6)),
        "la " * 9,
    ]
    rows = [
        (i, " ".join(rng.choices(fragments, k=rng.randint(0, 14)))) for i in range(400)
    ]
    deduped_df = remove_repeated_passages(
        docs(rows), passages=Passages(20, 3, threshold=1.0)
    )
    spans = dict(rows_of(deduped_df, "doc_id", "removed_spans"))
    expected = find_duplicate_words(rows, 20)
    assert 50 < sum(map(bool, expected.values())) < 350
    assert all(
        expected[doc_id] <= find_removed_words(text, spans[doc_id])
        for doc_id, text in rows
    )


def test_passage_shared_by_all_documents_is_kept_only_in_first(docs):
    rows = [(i, f"before{i} {TEXT} after{i}") for i in range(600)]
    deduped = rows_of(remove_repeated_passages(docs(rows)), "doc_id", "text")
    assert deduped == [rows[0], *((i, f"before{i}  after{i}") for i in range(1, 600))]


def test_handles_edge_case_rows(odd_docs, docs):
    deduped_df = remove_repeated_passages(odd_docs)
    assert deduped_df.columns == [*odd_docs.columns, "removed_chars", "source_ids"]
    actual = rows_of(deduped_df, "doc_id", "removed_chars", "source_ids", "text")
    assert len(actual) == odd_docs.count()
    assert [row for row in actual if row[1] or row[0] == 1] == [
        (1, 0, [], ""),
        (5, len(TEXT), [4], ""),
        (8, len(LONG_TEXT), [7], "\nand more"),
        (None, len(TEXT), [4], ""),
    ]
    assert remove_repeated_passages(docs([])).collect() == []


def test_report_removes_all_exact_duplicates_and_otherwise_only_near_duplicates(
    spark, sample_dir, sample_texts
):
    texts = dict(sample_texts)
    exact_duplicates = find_duplicate_words(sample_texts, 50)
    report = rows_of(queries.repeated_passages(spark, sample_dir))
    assert [row[0] for row in report] == list(texts)

    def shingle_passages(doc_id):
        words = texts[doc_id].lower().split()
        return [shingles(words[i : i + 50]) for i in range(len(words) - 49)]

    for doc_id, removed_chars, spans, source_ids, text in report:
        removed = find_removed_words(texts[doc_id], spans)
        assert exact_duplicates[doc_id] <= removed
        assert len(text) == len(texts[doc_id]) - removed_chars
        assert all(source_id < doc_id for source_id in set(source_ids) - {doc_id})
        if doc_id in source_ids:
            single_doc = [(doc_id, texts[doc_id])]
            assert (
                find_duplicate_words(single_doc, 50)[doc_id]
                or find_near_duplicate_words(single_doc)[doc_id]
            )
        if near_duplicates := removed - exact_duplicates[doc_id]:
            covering_passages = shingle_passages(doc_id)[
                max(min(near_duplicates) - 49, 0) : min(near_duplicates) + 1
            ]
            covering_shingles = set().union(*covering_passages)
            cutoffs = {doc_id: max(min(near_duplicates) - 49, 0)}
            earlier_passages = (
                shingle_passages(source_id)[: cutoffs.get(source_id)]
                for source_id in source_ids
            )
            candidates = [
                p
                for passages in earlier_passages
                for p in passages
                if p & covering_shingles
            ]
            assert any(
                jaccard(p, candidate) >= 0.8
                for p in covering_passages
                for candidate in candidates
            )


def get_shuffle_bytes(plan):
    metric = plan.metrics().get("shuffleBytesWritten")
    children = plan.children()
    child_bytes = sum(
        get_shuffle_bytes(children.apply(i)) for i in range(children.size())
    )
    return child_bytes + (metric.get().value() if metric.isDefined() else 0)


def test_excerpts_without_candidate_passages_are_not_shuffled(
    spark, settings, monkeypatch
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    monkeypatch.setattr("lendlake.llm.corpus.MAX_BROADCAST_BYTES", 0)
    excerpts_df = spark.range(2000).selectExpr(
        "id AS key",
        "id * 1000 AS excerpt",
        "transform(sequence(0, 99), i -> xxhash64(id, i)) AS shingles",
        "true AS wanting",
    )
    candidates_df = spark.createDataFrame(
        [(7000, [(0, 0, 9)])],
        "excerpt long, wanted array<struct<at: int, start: int, end: int>>",
    )
    counts_df = excerpts_df.filter("key = 7").selectExpr(
        "explode(shingles) AS shingle", "2L AS count", "0L AS first", "0 AS doubles"
    )
    intervals_df = passage_search._build_intervals(
        excerpts_df, candidates_df, counts_df, Passages()
    )
    assert {row.key for row in intervals_df.collect()} == {7}
    assert (
        0
        < get_shuffle_bytes(intervals_df._jdf.queryExecution().executedPlan())
        < 2000 * 100 * 8 / 10
    )


def test_near_duplicate_results_are_unchanged_without_broadcast(docs, monkeypatch):
    input_df = docs(
        [
            (i, replace_words(generate_text(70, i // 3), *[(10, 40), (), (25,)][i % 3]))
            for i in range(90)
        ]
    )
    expected = rows_of(remove_repeated_passages(input_df))
    monkeypatch.setattr("lendlake.llm.corpus.MAX_BROADCAST_BYTES", 0)
    assert rows_of(remove_repeated_passages(input_df)) == expected
