from pathlib import Path

import pytest

from lendlake.operators.picks import MergeRule
from lendlake.sources.catalogue import Catalogue
from lendlake.sources.derived import append_and_derive
from lendlake.sources.folders import (
    Folder,
    materialize,
    reclaiming_scratch,
    drop_scratch_tables,
)
from lendlake.sources.store import TableSpec, repartition_for_write
from tests.support import rows as r
from tests.support.compare import by

PLAIN_TABLE = TableSpec("plain", key=("k",))


@pytest.fixture
def pairs(spark):
    return lambda **values: spark.sql(
        f"VALUES {', '.join(map(str, values.items()))} AS t(k, v)"
    )


def content(table):
    return sorted(map(tuple, table.read().collect()))


def test_insert_absent_preserves_and_upsert_overwrites_existing_rows(lake, pairs):
    table = lake.stored(PLAIN_TABLE)
    table.insert_absent(pairs(a=1, b=1))
    table.insert_absent(pairs(b=2, c=2))
    assert content(table) == [("a", 1), ("b", 1), ("c", 2)]
    table.upsert(pairs(c=3, d=3))
    assert content(table) == [("a", 1), ("b", 1), ("c", 3), ("d", 3)]
    table.insert_absent(pairs(a=9))
    assert table.version() == 3


def test_upsert_is_idempotent_per_batch_id_after_compaction(lake, pairs, monkeypatch):
    monkeypatch.setattr("lendlake.sources.store.MAX_FOLDERS", 2)
    table = lake.stored(TableSpec("totals", key=("k",), merge=MergeRule(summed=("v",))))
    for batch_id in "1123441":
        table.upsert(pairs(a=int(batch_id)), batch_id)
    assert content(table) == [("a", 10)]
    assert len(table.read().inputFiles()) <= 2


def test_log_compaction_preserves_committed_batch_ids(lake, pairs, monkeypatch):
    monkeypatch.setattr("lendlake.sources.store.MAX_FOLDERS", 2)
    table = lake.stored(TableSpec("log"))
    for batch_id in range(6):
        table.append(pairs(a=batch_id), f"run/{batch_id}")
    assert [tuple(row) for row in table.append(pairs(a=99), "run/0").collect()] == [
        ("a", 0)
    ]
    assert content(table) == [("a", batch_id) for batch_id in range(6)]
    assert len(table.read().inputFiles()) < 6
    assert len(table._latest().batches) <= 1


def test_read_after_small_upsert_does_not_shuffle_unchanged_rows(lake, pairs, settings):
    settings({"spark.sql.adaptive.enabled": False})
    table = lake.stored(PLAIN_TABLE)
    table.upsert(lake.spark.range(20_000).selectExpr("string(id) AS k", "int(id) AS v"))
    table.upsert(pairs(**{"7": -1, "new": -2}))
    df = table.read()
    assert dict(df.collect()) == {str(n): n for n in range(20_000)} | {
        "7": -1,
        "new": -2,
    }

    def count_shuffled(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        counts = (
            count_shuffled(node.children().apply(i))
            for i in range(node.children().size())
        )
        return (metric.get().value() if metric.isDefined() else 0) + sum(counts)

    assert 0 < count_shuffled(df._jdf.queryExecution().executedPlan()) <= 3


def test_clear_deletes_only_files_from_current_run(lake, pairs):
    old = lake.stored(PLAIN_TABLE).append(pairs(a=1)).inputFiles()
    table = lake.stored(PLAIN_TABLE)
    new = table.append(pairs(b=2)).inputFiles()
    table.clear()
    assert content(table) == []
    assert [
        file for file in old + new if Path(file.removeprefix("file:")).exists()
    ] == old


def test_compaction_does_not_rewrite_large_base_files(lake, pairs, monkeypatch):
    monkeypatch.setattr("lendlake.sources.store.MAX_FOLDERS", 2)
    table = lake.stored(PLAIN_TABLE)
    base_df = table.upsert(
        lake.spark.range(20_000).selectExpr("string(id) AS k", "int(id) AS v")
    )
    for value in (1, 2):
        table.upsert(pairs(**{"7": value}))
    assert set(base_df.inputFiles()) < set(table.read().inputFiles())
    assert len(table.unused_folders()) == 2
    assert [row.v for row in table.read().filter("k = '7'").collect()] == [2]


def test_interrupted_write_preserves_previous_state(lake, pairs, crash_before):
    table = lake.stored(PLAIN_TABLE)
    table.replace(pairs(a=1))
    with crash_before(PLAIN_TABLE):
        table.replace(pairs(b=2))
    assert content(table) == [("a", 1)]
    assert len(table.unused_folders()) == 1


def test_drop_partitions_is_metadata_only(lake, pairs):
    table = lake.stored(TableSpec("parted", partition_by=("k",)))
    files = set(table.append(pairs(a=1, b=2)).inputFiles())
    table.drop_partitions(["a"])
    assert set(table.read().inputFiles()) < files
    table.append(pairs(a=3))
    assert content(table) == [("a", 3), ("b", 2)]
    (unused,) = table.unused_folders()
    assert unused.endswith("/k=a")
    assert Path(unused).is_dir()


def test_large_skewed_partition_is_written_by_multiple_tasks(
    lake, settings, monkeypatch
):
    monkeypatch.setattr("lendlake.sources.store.LARGE_BYTES", 1000)
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    df = lake.spark.range(0, 100_000, 1, 8).selectExpr(
        "xxhash64(id) AS v", "int(id > 9) AS k"
    )
    written_df = lake.stored(TableSpec("parted", partition_by=("k",))).append(df)
    assert sum("/k=1/" in file for file in written_df.inputFiles()) >= 4


def test_run_log_records_failures_without_exception_message(lake):
    with pytest.raises(KeyError), lake.runs.record("bad"):
        raise KeyError("a name that must not be logged")
    with lake.runs.record("good", scope="today") as run:
        assert by("job", lake.runs.read())["good"]["status"] == "STARTED"
        run.rows_stored = 3
    runs = by("job", lake.runs.read())
    assert (runs["bad"]["status"], runs["bad"]["notes"]) == ("FAILED", "KeyError")
    assert {
        key: run.rows_stored for key, run in lake.runs.succeeded("true").items()
    } == {("good", "today"): 3}


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        root.removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_cleanup_deletes_only_tables_created_inside_context(spark):
    outer_df = materialize(spark.range(3))
    with reclaiming_scratch(spark):
        files = materialize(outer_df).inputFiles()
    assert not any(Path(file.removeprefix("file:")).parent.exists() for file in files)
    assert outer_df.count() == 3


@pytest.mark.parametrize(("size_bytes", "broadcast"), [(1_000, True), (1 << 40, False)])
def test_catalogue_is_broadcast_only_when_small(lake, settings, size_bytes, broadcast):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    caps = [
        r.cap("p", 1, 1, 1, start="2025-01-01", end="2025-02-01"),
        r.cap("p", 2, 1, 1, start="2025-01-31"),
    ]
    r.write_tables(lake.input_dir, reference_entries=caps)
    catalogue = Catalogue(lake.table("reference_entries"), size_bytes)
    days_df = lake.spark.sql(
        "VALUES ('p', '2024-12-31'), ('p', '2025-01-01'), ('p', '2025-01-31') AS t(product_id, d)"
    )
    df = catalogue.with_entry(
        days_df, "cap", catalogue.entries("cap"), ["product_id"], "date(d)"
    )
    df = df.select("d", "cap.daily_count_cap")
    assert dict(df.collect()) == {"2024-12-31": None, "2025-01-01": 1, "2025-01-31": 2}
    assert (
        "Broadcast" in df._jdf.queryExecution().executedPlan().toString()
    ) == broadcast


def test_derived_tables_update_incrementally_and_backfill_after_crash(
    lake, crash_before
):
    source = TableSpec("source")
    doubled = TableSpec("doubled", key=("id",))
    row_counts = []

    def derive(df):
        row_counts.append(df.count())
        return df.selectExpr("2 * id AS id")

    def append(start, end):
        append_and_derive(lake, source, lake.spark.range(start, end), {doubled: derive})

    append(0, 10)
    append(10, 12)
    with crash_before(doubled):
        append(12, 15)
    append(15, 16)
    assert row_counts == [10, 2, 3, 15, 1]
    assert sorted(row.id for row in lake.stored(doubled).read().collect()) == list(
        range(0, 32, 2)
    )


def test_drop_scratch_tables_deletes_only_specified_tables(spark):
    retained_df, dropped_df = (materialize(spark.range(3)) for _ in range(2))
    folder = Folder(spark, dropped_df.inputFiles()[0].rpartition("/")[0])
    drop_scratch_tables(dropped_df)
    assert not folder.exists()
    assert retained_df.count() == 3


def test_repartition_for_write_balances_tasks_by_bytes(spark, monkeypatch):
    df = spark.range(20_000).selectExpr(
        "id",
        "IF(id % 50 = 0, NULL, id % 3) AS day",
        "repeat('x', IF(id % 50 = 0, 100000, 10)) AS body",
        "map('id', id) AS tags",
    )

    def get_max_task_bytes():
        balanced_df = repartition_for_write(df, ["day"])
        assert balanced_df.schema == df.schema
        sizes_df = balanced_df.selectExpr(
            "spark_partition_id() AS task", "length(body) AS size"
        )
        task_bytes = [
            total for _, total in sizes_df.groupBy("task").sum("size").collect()
        ]
        assert sum(task_bytes) == 400 * 100_000 + 19_600 * 10
        return max(task_bytes)

    assert get_max_task_bytes() < 8_000_000
    monkeypatch.setattr("lendlake.sources.store.WRITE_TASK_BYTES", 2_000_000)
    assert get_max_task_bytes() < 3_500_000
