"""Tests for the conversation prefix trie. All conversations are synthetic."""

import random
import tracemalloc
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, size, split

from lendlake.llm import prefix_trie
from lendlake.llm.prefix_trie import TrieLimits, build_prefix_trie
from lendlake.llm.queries import read_table, build_trie_report
from lendlake.llm.trie_forest import SYMBOL_BYTES, STAT_COLUMNS, contract_forest
from lendlake.operators.ordered import with_totals_before
from tests.llm.support import LONG_TEXT, sort_rows, rows_of

CONVERSATION_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force_prefixes(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_chars = defaultdict(int)
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            saved_chars[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1]) if node else 0
            )

    def build_row(node, ids):
        terminal_ids = ",".join(
            str(cid) for cid in ids if len(conversations[cid]) == len(node)
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        stats = len(ids), len(children[node]), leaf_counts[node], saved_chars[node]
        return (
            ids[0],
            len(node),
            parent_id,
            *stats,
            sha256(terminal_ids.encode()).hexdigest(),
        )

    return sort_rows(build_row(*item) for item in ids_by_prefix.items())


def generate_branching_conversations(
    count: int, seed: int
) -> dict[int, list[tuple[str, str]]]:
    """Generate conversations from a small pool of turns; a third are identical, one is very long."""
    rng = random.Random(seed)
    turns = [("user", "hi"), ("user", "🙂é"), ("bot", "hi"), ("", ""), ("use", "rhi")]
    conversations = [
        rng.choices(turns, [9, 3, 1, 1, 1], k=rng.randint(0, 9)) for _ in range(count)
    ]
    conversations += [turns[:1] * 6] * (count // 2) + [turns[:1] * 40]
    return dict(
        zip(
            rng.sample(range(-500, 5000), len(conversations)),
            conversations,
            strict=True,
        )
    )


@pytest.fixture
def trie_of(spark):
    def build_trie(conversations, **options):
        rows = [
            (i, n, *turn)
            for i, turns in conversations.items()
            for n, turn in enumerate(turns)
        ]
        ids_df = spark.createDataFrame(
            [(conv_id,) for conv_id in conversations], "conv_id bigint"
        )
        return build_prefix_trie(
            spark.createDataFrame(rows, CONVERSATION_SCHEMA),
            conversations=ids_df,
            **options,
        )

    return build_trie


@pytest.mark.parametrize(
    ("partitions", "batch", "layout"),
    [(1, 10_000, TrieLimits()), (7, 5, TrieLimits(1024, 2)), (4, 3, TrieLimits(3, 4))],
)
def test_trie_is_independent_of_partitioning_batch_size_and_limits(
    trie_of, settings, partitions, batch, layout
):
    settings(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch,
        }
    )
    conversations = generate_branching_conversations(300, seed=partitions)
    report_df = build_trie_report(trie_of(conversations, layout=layout))
    assert rows_of(report_df) == brute_force_prefixes(conversations)


def test_sample_conversations_match_brute_force(spark, sample_dir):
    turns_df = read_table(spark, sample_dir, "conversations")
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(turns_df.collect()):
        conversations[conv_id].append((role, text))
    assert rows_of(
        build_trie_report(build_prefix_trie(turns_df))
    ) == brute_force_prefixes(conversations)


def test_nodes_support_turn_content_and_custom_size_column(trie_of):
    shared_prefix = [("user", "one two"), ("user", "one two")]
    conversations = {
        1: [*shared_prefix, ("bot", "yes")],
        2: [*shared_prefix, ("bot", "no")],
    }
    trie = trie_of(conversations, size=size(split("text", " ")))
    assert rows_of(
        trie.with_turns(), "depth", "conv_id", "role", "text", "saved_tokens"
    ) == [
        (0, 1, None, None, 4),
        (1, 1, "user", "one two", 4),
        (2, 1, "user", "one two", 2),
        (3, 1, "bot", "yes", 0),
        (3, 2, "bot", "no", 0),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 5, "user", LONG_TEXT),
        (1, None, None, None),
        (1, 7, "bot", "a"),
        (1, 7, "bot", "a"),
    ]
    rows += [(2, 0, "", ""), (2, 1, "user", f"{LONG_TEXT}!"), (None, 0, "user", "lost")]
    rows += [(3, -1, None, ""), (3, 9, "user", LONG_TEXT)]
    conflicting_columns = dict.fromkeys(
        ["size", "symbol", "place", "path", "offset", "node"], lit("x")
    )
    trie = build_prefix_trie(
        spark.createDataFrame(rows, CONVERSATION_SCHEMA).withColumns(
            conflicting_columns
        )
    )
    assert rows_of(build_trie_report(trie)) == brute_force_prefixes(
        {
            1: [("", ""), ("user", LONG_TEXT), ("bot", "a"), ("bot", "a")],
            2: [("", ""), ("user", f"{LONG_TEXT}!")],
            3: [("", ""), ("user", LONG_TEXT)],
        }
    )


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "bot", "b"),
        (2, 3, "bot", "b"),
        (2, 3, "user", "a"),
    ]
    trie = build_prefix_trie(spark.createDataFrame(rows, CONVERSATION_SCHEMA))
    assert rows_of(trie.nodes, "depth", "n_convs") == [(0, 2), (1, 2), (2, 2)]


@pytest.mark.parametrize("conversations", [{}, {4: [], 10: []}])
def test_input_without_turns_yields_at_most_a_root_node(trie_of, conversations):
    assert rows_of(build_trie_report(trie_of(conversations))) == brute_force_prefixes(
        conversations
    )


def test_numbers_turns_only_in_conversations_reaching_path_limit(spark, monkeypatch):
    numbered_conv_ids = set()

    def with_totals_before_spy(df, *columns, **totals):
        numbered_conv_ids.update(row.conv_id for row in df.collect())
        return with_totals_before(df, *columns, **totals)

    monkeypatch.setattr(prefix_trie, "with_totals_before", with_totals_before_spy)
    turns = [(None, None, None), (4, "bot", "a"), (4, "bot", "a"), (9, "user", "")]
    rows = [
        (length, *turn) for length in (1, 3, 4) for turn in reversed(turns[:length])
    ]
    turns_df = spark.createDataFrame(
        rows + [(None, *turn) for turn in turns], CONVERSATION_SCHEMA
    )
    ids_df = spark.createDataFrame(
        [(0,), (0,), (3,), (4,), (4,), (None,)], "conv_id bigint"
    )
    trie = build_prefix_trie(
        turns_df, conversations=ids_df, layout=TrieLimits(turns_per_path=4)
    )
    assert numbered_conv_ids == {4}
    normalized_turns = [(role or "", text or "") for _, role, text in turns]
    expected = brute_force_prefixes(
        {length: normalized_turns[:length] for length in (0, 1, 3, 4)}
    )
    assert rows_of(build_trie_report(trie)) == expected


def test_contract_forest_bounds_memory_per_node_and_accepts_empty_batches():
    rng, num_turns = random.Random(0), 50
    base_row = dict.fromkeys(STAT_COLUMNS, 0) | {
        "n_convs": 1,
        "offset": 0,
        "sizes": [2**62] * num_turns,
    }
    paths = sorted(rng.randbytes(num_turns * SYMBOL_BYTES) for _ in range(400))
    batch = pa.RecordBatch.from_pylist(
        [
            base_row | {"conv_id": 2**62 + i, "path": path}
            for i, path in enumerate(paths)
        ]
    )
    nodes = pa.Table.from_batches(contract_forest(True, [batch[:0], batch, batch[:0]]))
    assert sorted(nodes["conv_id"].to_pylist()) == sorted(
        batch["conv_id"].to_pylist() * num_turns
    )
    tracemalloc.start()
    try:
        list(contract_forest(True, [batch]))
        assert tracemalloc.get_traced_memory()[1] < 350 * len(nodes)
    finally:
        tracemalloc.stop()
