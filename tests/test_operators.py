"""Test generic operators against brute-force results, using low limits to force many iterations."""

import hashlib
import random
from collections import defaultdict
from datetime import timedelta

import pyarrow as pa
import pytest
from lendlake.operators.baselines import with_anomaly_scores
from lendlake.operators.chains import resolve_roots
from lendlake.operators.claims import select_winning_claims
from lendlake.operators.components import connected_components
from lendlake.operators.fingerprints import ordered_digest, unordered_checksums
from lendlake.operators.joins import lookup_join, prefilter
from lendlake.operators.json_schema import SchemaSet
from lendlake.operators.ordered import asof_join, with_blocks, with_totals_before
from lendlake.operators.similarity import match_within_two_edits
from tests.support.brute_force import edit_distance, traverse_parents
from tests.support.compare import by
from tests.support.rows import at


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.fixture
def chance():
    return random.Random(5)


def test_aqe_splits_skewed_join_with_aggregated_lookup(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "IF(id % 10 = 0, id, 0) AS k", "xxhash64(id) AS v"
    )
    joined_df = (
        lookup_join(df, df.groupBy("k").count(), ["k"]).groupBy("count").max("v")
    )
    assert sorted(row["count"] for row in joined_df.collect()) == [1, 90_001]
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_prefilter_keeps_all_rows_above_broadcast_limit(spark, monkeypatch):
    assert prefilter(spark.range(100), spark.range(10), "id").count() == 10
    monkeypatch.setattr("lendlake.operators.joins.MAX_BROADCAST_HASHES", 9)
    assert prefilter(spark.range(100), spark.range(10), "id").count() == 100


def test_hot_key_is_split_into_blocks_despite_identical_timestamps(spark):
    df = spark.range(40_000).selectExpr(
        "id % 2 * id AS k", "timestamp_seconds(0) AS at", "id"
    )
    blocks_df = with_blocks(df, ["k"], ["at", "id"])
    assert blocks_df.filter("k != 0 AND _is_cut").count() <= 64
    block_ids = blocks_df.filter("k = 0").toArrow().sort_by("id")["_block"].to_pylist()
    assert block_ids == sorted(block_ids)
    assert max(map(block_ids.count, set(block_ids))) < 20_000 / 8


def test_running_totals_exclude_current_row(frame, chance):
    rows = [
        {
            "k": chance.choice(["hot"] * 5 + ["cold", None]),
            "n": n,
            "v": chance.randrange(99),
        }
        for n in range(600)
    ]
    actual = by(
        "n",
        with_totals_before(
            frame(rows), ["k"], ["n"], total=("sum", "v"), top=("max", "v")
        ),
    )
    preceding_values = defaultdict(list)
    for row in rows:
        values = preceding_values[row["k"]]
        assert actual[row["n"]] == row | {
            "total": sum(values),
            "top": max(values, default=None),
        }
        values.append(row["v"])


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_nearest_right_row(frame, chance, forward, strict):
    def make_events(id_col, ts_col, count):
        times = (
            at("2025-01-01") + timedelta(seconds=20 * chance.randrange(80))
            for _ in range(count)
        )
        return [
            {"k": chance.choice(["a", "b", None]), ts_col: t, id_col: n}
            for n, t in enumerate(times)
        ]

    left_rows = make_events("n", "at", 300)
    right_rows = make_events("mark", "marked_at", 60)
    joined_df = asof_join(
        frame(left_rows),
        frame(right_rows),
        ["k"],
        row_id="n",
        row_time="at",
        mark_time="marked_at",
        forward=forward,
        strict=strict,
    )
    actual = by("n", joined_df)
    for left in left_rows:
        candidates = [
            (right["marked_at"], right["mark"])
            for right in right_rows
            if left["k"] and right["k"] == left["k"]
            if (
                not strict
                if right["marked_at"] == left["at"]
                else (right["marked_at"] > left["at"]) == forward
            )
        ]
        nearest = (min if forward else max)(candidates, default=(None, None))
        assert (actual[left["n"]]["marked_at"], actual[left["n"]]["mark"]) == nearest


def test_connected_components_of_path_star_and_ring_graphs(frame, chance):
    nodes = chance.sample(range(-5000, 5000), 700)
    path = sorted(nodes[:300])
    star = nodes[300:650]
    ring = nodes[650:698]
    pair = nodes[698:]
    edges = [
        *zip(path, path[1:]),
        *((star[9], n) for n in star),
        *zip(ring, ring[1:] + ring[:1]),
        pair,
    ]
    labels_df = connected_components(
        frame([{"a": a, "b": b} for a, b in edges]), edges_per_task=60
    )
    assert dict(labels_df.collect()) == {
        n: min(component) for component in (path, star, ring, pair) for n in component
    }


def test_claims_resolve_in_order_with_chained_conflicts_and_hot_keys(frame, chance):
    chains = [
        [f"{name}{n}", f"{name}{n + 1}"]
        for name, size in (("long", 70), ("short", 20))
        for n in range(size)
    ]
    skewed_keys = [["kiosk", f"own{n}"] for n in range(50)] + [
        [f"own{n}"] for n in range(50)
    ]
    random_keys = [
        [f"k{n}" for n in chance.sample(range(60), chance.randint(1, 3))]
        for _ in range(150)
    ]
    claims = [
        {"id": n, "keys": keys}
        for n, keys in enumerate(chains + skewed_keys + random_keys)
    ]
    claimed_keys, winning_ids = set(), []
    for claim in claims:
        if not claimed_keys & set(claim["keys"]):
            claimed_keys |= set(claim["keys"])
            winning_ids.append(claim["id"])
    assert (
        sorted(by("id", select_winning_claims(frame(claims), claims_per_walk=30)))
        == winning_ids
    )


def test_resolve_roots_handles_long_chains_and_cycles(frame, chance):
    nodes = chance.sample(range(10_000), 420)
    parents = dict(zip(nodes[:200], nodes[1:201], strict=True))
    parents |= {node: chance.choice(nodes[201:340]) for node in nodes[201:335]}
    parents |= dict(zip(nodes[340:], [*nodes[341:], nodes[356]], strict=True))
    edges_df = frame(
        [{"node": node, "parent": parent} for node, parent in parents.items()]
    )
    actual = by("node", resolve_roots(edges_df, cut_cycles=True))
    assert actual.keys() == parents.keys()
    for node in parents:
        path, cycle = traverse_parents(node, parents)
        root = min(cycle, default=path[-1])
        assert actual[node] == {
            "node": node,
            "root": root,
            "hops": path.index(root),
            "cyclic": bool(cycle),
        }


def admit_sequentially(amounts, max_count, budget):
    admitted = []
    for index, amount in enumerate(amounts):
        if (
            len(admitted) < max_count
            and sum(amounts[n] for n in admitted) + amount <= budget
        ):
            admitted.append(index)
    return admitted


def test_fuzzy_matching_in_small_and_large_blocks(frame, chance):
    long_name = "".join(chance.choices("abcdefgh", k=55))

    def add_typos(text):
        for _ in range(chance.randrange(3)):
            pos = chance.randrange(len(text))
            text = (
                text[:pos]
                + chance.choice(["", "é"])
                + text[pos + chance.randrange(2) :]
            )
        return text

    def make_rows():
        short = [
            "".join(chance.choices("ab\U0001f600", k=chance.randrange(7)))
            for _ in range(90)
        ]
        blocks = {1: short, 2: short[:6], 3: [add_typos(long_name) for _ in range(40)]}
        return [
            {"block": block, "text": text}
            for block, names in blocks.items()
            for text in set(names)
        ]

    probes, targets = make_rows(), make_rows()
    expected_matches = [
        (probe["block"], probe["text"], target["text"], distance)
        for probe in probes
        for target in targets
        if probe["block"] == target["block"]
        and (distance := edit_distance(probe["text"], target["text"])) <= 2
    ]
    matches_df = match_within_two_edits(
        frame(probes), frame(targets), "block", "text", direct_partners=8
    )
    assert sorted(map(tuple, matches_df.collect())) == sorted(expected_matches)


def test_ordered_digest_matches_md5_of_concatenated_text(frame, chance, settings):
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 64,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rows = [
        {"g": int(n % 9 == 0), "t": f"é{chance.randrange(300) * (n % 2)}"}
        for n in range(2000)
    ]
    actual = by("g", ordered_digest(frame(rows), ["g"], ["t"], "t"))
    for group in (0, 1):
        texts = sorted(row["t"] for row in rows if row["g"] == group)
        digest = hashlib.md5(",".join(texts).encode()).hexdigest()
        assert actual[group] == {
            "g": group,
            "row_count": len(texts),
            "checksum": digest,
        }


def test_unordered_checksums_ignore_order_but_not_duplicates_or_nulls(frame):
    groups = {
        "a": ["x", "x", ""],
        "b": ["", "x", "x"],
        "c": ["x", "", ""],
        "d": ["x", "x", None],
    }
    df = frame(
        [
            {"g": group, "v": value}
            for group, values in groups.items()
            for value in values
        ]
    )
    checksums = {
        row.g: row.checksum for row in unordered_checksums(df, ["g"], ["v"]).collect()
    }
    assert checksums["a"] == checksums["b"]
    assert len(set(checksums.values())) == 3


def test_anomaly_scores_handle_zero_variance_outliers_and_missing_baselines(frame):
    cases = [
        ("z_score", 20.0, [0.1, 0.1, 0.1], 0.0, "info"),
        ("z_score", 7.0, [9.0, 11.0], -3.0, "warn"),
        ("mad", 11.0, [10.0, 10.0, 10.0, 10.0, 200.0], 0.0, "info"),
        ("mad", 25.0, [10.0, 11.0, 9.0, 10.0, 12.0], 10.117361, "page"),
        ("mad", 25.0, None, None, "info"),
    ]
    samples_df = frame(
        [
            {"method": m, "observed": o, "baseline": b, "threshold": 3.0}
            for m, o, b, *_ in cases
        ]
    )
    assert [
        (row.score, row.severity) for row in with_anomaly_scores(samples_df).collect()
    ] == [c[3:] for c in cases]


@pytest.mark.parametrize(
    "text",
    ["{", "[]", '{"required": 5}', '{"pattern": "("}', '{"items": {"$ref": "#/gone"}}'],
)
def test_schema_set_rejects_invalid_schemas(text):
    assert SchemaSet().add(text) is None


def test_hot_keys_are_salted_when_aqe_is_disabled(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    df = spark.range(0, 8000, 1, 8).selectExpr("id", "0 AS k")
    joined_df = lookup_join(
        df, spark.range(2).selectExpr("int(id) AS k", "id AS v"), ["k"]
    )
    partition_sizes = [
        row[1]
        for row in joined_df.selectExpr("spark_partition_id() AS p")
        .groupBy("p")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) <= 4000
