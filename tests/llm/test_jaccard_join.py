import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendlake.llm import jaccard_join as module
from lendlake.llm import queries
from lendlake.llm.arrays import Ragged, mix64
from lendlake.llm.batches import to_struct_array
from lendlake.llm.families import build_candidate_groups
from lendlake.llm.jaccard_join import drop_near_duplicates, jaccard_join
from lendlake.llm.lsh_forest import LABELS_SCHEMA, LshForest
from lendlake.llm.set_overlaps import compute_intersection_sizes
from tests.llm.support import (
    EDGE_CASE_ROWS,
    replace_words,
    jaccard,
    expected_jaccard_classes,
    generate_text,
    rows_of,
)

RESULT_COLUMNS = ("doc_id", "class_id", "class_size", "n_links")


def make_ragged_array(sets):
    values = np.array([value for members in sets for value in members], np.int64)
    return Ragged.of_lengths(mix64(values), list(map(len, sets)))


@given(*[st.lists(st.sets(st.integers(0, 400)), min_size=1, max_size=30)] * 2)
def test_intersection_sizes_are_exact(left, right):
    assert compute_intersection_sizes(
        make_ragged_array(left), make_ragged_array(right)
    ).tolist() == [[len(a & b) for b in right] for a in left]


def test_lsh_label_collision_rate_matches_recall_formula():
    pairs = [(range(i, i + 90), range(i + 10, i + 100)) for i in range(1, 200_000, 100)]
    a, b = (
        LshForest().labels(make_ragged_array(side)).flatten()
        for side in zip(*pairs, strict=True)
    )
    root_matches, path_matches = (
        a.field(i).to_numpy() == b.field(i).to_numpy() for i in (0, 1)
    )
    assert root_matches.mean() == pytest.approx(0.8**4, abs=0.01)
    assert (root_matches & path_matches).mean() == pytest.approx(0.8**8, abs=0.01)


def test_shortens_prefixes_further_only_for_sets_with_neighbours(spark):
    forest = LshForest(trees=1, shortest=1, longest=3)
    clustered_rows = [
        (node, [(1, 0x0101 if node < 5 else 0x0202)]) for node in range(10)
    ]
    sparse_rows = [(20, [(2, 0x0101)]), (21, [(2, 0x0202)]), (22, [(2, 0x0203)])]
    sets_df = spark.createDataFrame(
        clustered_rows + sparse_rows, f"node bigint, labels {LABELS_SCHEMA}"
    )
    branches = {}
    for branch, node, _ in forest.meetings(
        sets_df, similarity=0.99, recall=0.975
    ).collect():
        branches.setdefault(branch, set()).add(node)
    expected = [set(range(5)), set(range(5, 10)), set(range(10)), {21, 22}]
    assert sorted(map(sorted, branches.values())) == sorted(map(sorted, expected))


def test_rejects_unreachable_target_recall(docs):
    with pytest.raises(ValueError, match="cannot reach recall"):
        jaccard_join(docs([(1, "a")]), threshold=0.3)


def test_links_pairs_at_threshold_but_not_below(docs):
    rows = []
    for seed in range(150):
        words = generate_text(104, seed).split()
        rows += [
            (2 * seed, " ".join(words)),
            (2 * seed + 1, " ".join(words[: 84 - seed % 2])),
        ]
    expected = expected_jaccard_classes(rows)
    assert sum(row[-1] for row in expected) == 150
    assert (
        rows_of(jaccard_join(docs(rows), target_recall=0.99999), *RESULT_COLUMNS)
        == expected
    )


def test_counts_all_links_across_blocks_in_large_loosely_connected_cluster(
    docs, monkeypatch
):
    monkeypatch.setattr("lendlake.operators.components.MAX_EDGES_PER_TASK", 30)
    rng = random.Random(0)
    base = generate_text(200, seed=0)
    variants = [
        replace_words(base, *rng.sample(range(200), i % 7), tag=str(i))
        for i in range(240)
    ]
    words = generate_text(400, seed=1).split()
    chain = [" ".join(words[start : start + 150]) for start in range(0, 250, 12)]
    rows = list(
        enumerate([*variants, *variants[:30], *chain, base.upper().replace("SS", "ß")])
    )
    result_df = jaccard_join(docs(rows), block_shingles=15_000)
    expected = expected_jaccard_classes(rows)
    assert rows_of(result_df, *RESULT_COLUMNS) == expected
    retained_ids = rows_of(
        drop_near_duplicates(docs(rows), block_shingles=15_000), "doc_id"
    )
    assert retained_ids == sorted({row[1:2] for row in expected})


def test_counts_links_in_tight_cluster_without_pairwise_comparisons(docs, monkeypatch):
    tiles, original_tiles = [], module._tiles
    monkeypatch.setattr(
        module, "_tiles", lambda *dfs: tiles.append(original_tiles(*dfs)) or tiles[0]
    )
    rows = [(i, f"{generate_text(300, seed=0)} {i}") for i in range(500)]
    assert rows_of(jaccard_join(docs(rows)), *RESULT_COLUMNS) == [
        (i, 0, 500, 499) for i in range(500)
    ]
    assert tiles[0].isEmpty()


def test_similar_sets_always_share_a_candidate_group(spark):
    rng = random.Random(0)
    sets = [set(), *(set(range(1000, 1000 + size)) for size in (40, 50))]
    for base in range(100, 1000, 15):
        pool = [*range(6), *range(base, base + rng.randint(1, 15))]
        sets += [set(rng.sample(pool, len(pool) - rng.randint(0, 3))) for _ in range(4)]
    sets_df = spark.createDataFrame(
        enumerate(map(list, sets)), "node long, shingles array<long>"
    )
    group_by_node = dict(rows_of(build_candidate_groups(sets_df, 0.8)))
    pairs = combinations(range(len(sets)), 2)
    links = [(a, b) for a, b in pairs if jaccard(sets[a], sets[b]) >= 0.8]
    assert (1, 2) in links and all(
        group_by_node[a] == group_by_node[b] for a, b in links
    )
    assert 0 not in group_by_node and len(set(group_by_node.values())) > 30


def test_pages_sharing_a_template_are_compared_only_with_their_own_variants(
    docs, monkeypatch
):
    tiles, original_tiles = [], module._tiles
    monkeypatch.setattr(
        module, "_tiles", lambda *dfs: tiles.append(original_tiles(*dfs)) or tiles[0]
    )
    pages = [
        f"{generate_text(200, seed=0)} {generate_text(100, seed)}"
        for seed in range(1, 401)
    ]
    rows = list(
        enumerate(
            [*pages, *(replace_words(page, 220, 250, 280, 290) for page in pages[:50])]
        )
    )
    assert rows_of(
        jaccard_join(docs(rows), crowd=1), *RESULT_COLUMNS
    ) == expected_jaccard_classes(rows)
    assert rows_of(tiles[0], "size(first)", "size(second)") == [(1, 1)] * 50


def test_handles_edge_case_rows(odd_docs, docs):
    assert rows_of(jaccard_join(odd_docs), *RESULT_COLUMNS) == expected_jaccard_classes(
        EDGE_CASE_ROWS
    )
    assert rows_of(
        jaccard_join(odd_docs, crowd=1), *RESULT_COLUMNS
    ) == expected_jaccard_classes(EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert [row[0] for row in rows_of(deduped_df, "doc_id")] == [
        -9,
        1,
        4,
        6,
        6,
        7,
        None,
    ]
    assert jaccard_join(docs([])).collect() == []


def test_report_matches_brute_force_comparison(spark, sample_dir, sample_texts):
    actual = rows_of(queries.near_copies(spark, sample_dir))
    assert [row[:4] for row in actual] == expected_jaccard_classes(sample_texts)
    assert all(
        is_kept == (doc_id == class_id) for doc_id, class_id, *_, is_kept in actual
    )


def test_checksum_collisions_are_not_treated_as_duplicates(docs, monkeypatch):
    original_signatures = module._signatures

    def make_colliding_signatures(texts, **options):
        labels = original_signatures(texts, **options).field("labels")
        return to_struct_array(checksum=np.zeros(len(texts), np.int64), labels=labels)

    monkeypatch.setattr(module, "_signatures", make_colliding_signatures)
    rows = [(1, "a b c d e f"), (2, "u v w x y z"), (3, "a b c d e f"), (4, "")]
    expected = [(1, 1, 2, 1), (2, 2, 1, 0), (3, 1, 2, 1), (4, 4, 1, 0)]
    assert rows_of(jaccard_join(docs(rows)), *RESULT_COLUMNS) == expected
