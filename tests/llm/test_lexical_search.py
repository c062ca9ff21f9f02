import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlake.crosscheck import statements
from lendlake.llm import queries
from lendlake.llm.arrays import Ragged
from lendlake.llm.ball_tree import BallTree, SparseVectors, TopKScores
from lendlake.llm.lexical_search import Bm25, SearchLimits, rank_documents
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, TEXT, sort_rows, rows_of


def count_terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def brute_force_bm25(rows, query_rows, top=10, k1=8, b=75):
    bags = [(doc_id, bag) for doc_id, text in rows if (bag := count_terms(text))]
    total_terms = sum(bag.total() for _, bag in bags)
    doc_freqs = Counter(term for _, bag in bags for term in bag)

    def score(query, bag):
        length_norm = 100 - b + b * bag.total() * len(bags) // total_terms
        return sum(
            math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * bag[term] // (1000 * bag[term] + k1 * length_norm))
            for term in query.elements()
            if term in bag
        )

    results = []
    for query_id, text in set(query_rows):
        scores = [
            (-score(count_terms(text), bag), doc_id is None, doc_id)
            for doc_id, bag in bags
        ]
        top_hits = sorted(hit for hit in scores if hit[0])[:top]
        results += [
            (query_id, rank, hit[2], -hit[0]) for rank, hit in enumerate(top_hits, 1)
        ]
    return sort_rows(results)


def build_ball_tree(matrix, leaf_size):
    rows, dimensions = np.nonzero(matrix)
    indices = Ragged.of_lengths(dimensions, np.bincount(rows))
    vectors = SparseVectors(indices, matrix[rows, dimensions])
    return BallTree(vectors, np.arange(len(matrix)), matrix.shape[1], leaf_size)


def top_inner_products(matrix, query, top):
    ranked = sorted(
        (-score, row) for row, score in enumerate((matrix @ query).tolist()) if score
    )
    return [(-score, row) for score, row in ranked[:top]]


@pytest.fixture
def search(docs):
    def run_search(corpus, search_queries, **options):
        corpus = docs(corpus) if isinstance(corpus, list) else corpus
        search_queries = docs(search_queries, query=None, block="x", rank=None)
        return rows_of(
            rank_documents(corpus, search_queries, query_id_column="doc_id", **options)
        )

    return run_search


def test_report_matches_reference_sql(spark, sample_dir, sample_db):
    expected = sample_db.sql(statements()["benchmark_search"]).fetchall()
    assert len(expected) > 100
    assert rows_of(queries.benchmark_search(spark, sample_dir)) == sort_rows(expected)


@settings(deadline=None, max_examples=200)
@given(st.integers(0, 2**32), st.sampled_from([2, 1_000_000]), st.integers(1, 5))
def test_ball_tree_matches_brute_force_including_ties(seed, max_value, leaf_size):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(1, max_value + 1, (60, 8)) * (rng.random((60, 8)) < 0.4)
    matrix = np.repeat(matrix[matrix.any(axis=1)], 2, axis=0)
    query = rng.integers(0, 3, 8) * rng.choice([1, 10**11 + 1])
    top_k = TopKScores(5)
    build_ball_tree(matrix, leaf_size).search(np.arange(8), query, top_k)
    assert list(top_k) == top_inner_products(matrix, query, 5)


def test_ball_tree_prunes_irrelevant_subtrees():
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 1000, (2000, 200))
    for row in matrix:
        row[10 * rng.integers(20) :][:10] += rng.integers(500_000, 900_000, 10)
    query = np.ones(200, np.int64)
    query[30:40] = 5000
    top_k = TopKScores(10)
    num_scored = build_ball_tree(matrix, 16).search(np.arange(200), query, top_k)
    assert list(top_k) == top_inner_products(matrix, query, 10)
    assert num_scored < len(matrix) / 5


def test_block_shard_and_leaf_sizes_do_not_affect_results(search):
    rng = random.Random(0)
    words = ["the"] * 9 + [f"w{n}" for n in range(30)] + ["É", "é", "A_b", "x—y"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(150)]
    rows = list(enumerate(texts + texts[:1] * 75))
    query_rows = list(
        enumerate([texts[0], "the", "w1 w1 w1 W2", "É", "a b", "x y", "absent"])
    )
    limits = SearchLimits(block_bytes=70, shard_entries=100, leaf_size=3)
    actual = search(rows, query_rows, top=7, bm25=Bm25(12, 40), layout=limits)
    assert actual == brute_force_bm25(rows, query_rows, top=7, k1=12, b=40)


def test_handles_edge_case_rows(search, odd_docs):
    query_rows = [
        (1, TEXT[:90]),
        (1, TEXT[:90]),
        (1, "more"),
        (2, None),
        (3, "?"),
        (4, LONG_TEXT),
    ]
    query_rows += [(None, "日本語 İ"), (None, LONG_TEXT[-20:])]
    assert search(odd_docs, query_rows) == brute_force_bm25(EDGE_CASE_ROWS, query_rows)


@pytest.mark.parametrize(
    ("rows", "asked"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "")], [(1, "a")])],
)
def test_returns_no_results_when_documents_or_queries_have_no_terms(
    search, rows, asked
):
    assert search(rows, asked) == []
