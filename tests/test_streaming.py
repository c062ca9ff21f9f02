"""Tests for streaming jobs across micro-batches, including recovery from mid-batch failures."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from lendlake import jobs
from lendlake.streaming.pairing import BUREAU_ARRIVALS, FRAUD_CALLS
from lendlake.streaming.volume import FEED_VOLUME
from lendlake.streaming.webhooks import (
    ACCEPTED_BODIES,
    ACCEPTED_DELIVERIES,
    DEAD_LETTERS,
    DISTINCT_MESSAGES,
    REJECTED_DELIVERIES,
)
from tests.support import rows as r
from tests.support.compare import assert_same_rows, by, select_columns


@pytest.fixture
def interrupted(lake, run, expected, crash_before):
    """Return a runner that streams dirty data in three chunks, crashing on the second.

    Bronze objects arrive out of order.
    """
    decisions = sorted(
        expected.rows("decisions"),
        key=lambda row: (row["requested_at"], row["decision_id"]),
    )
    stream_inputs = {
        "bronze_objects": expected.rows("bronze_objects"),
        "decisions": decisions,
    }
    r.write_tables(
        lake.input_dir,
        **{t: expected.rows(t) for t in ("known_customers", "reference_entries")},
    )

    def write_chunk(index):
        chunks = {
            t: rows[len(rows) * index // 3 : len(rows) * (index + 1) // 3]
            for t, rows in stream_inputs.items()
        }
        r.write_tables(lake.input_dir, **chunks)

    def run_interrupted(job, table):
        write_chunk(0)
        run(job)
        write_chunk(1)
        with crash_before(table):
            run(job)
        write_chunk(2)
        return run(job, files_per_batch=1)

    return run_interrupted


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("aml_webhook_intake", REJECTED_DELIVERIES),
        ("stream_aml_reconcile", DEAD_LETTERS),
        ("stream_feed_volume", FEED_VOLUME),
        ("stream_fraud_pairing", FRAUD_CALLS.table),
        ("stream_bureau_arrivals", BUREAU_ARRIVALS.table),
    ],
)
def test_restarted_stream_matches_uninterrupted_output(
    interrupted, expected, name, table
):
    assert_same_rows(interrupted(getattr(jobs, name), table), expected.rows(name))


def test_deduplicates_messages_across_batches_and_restarts(interrupted, expected):
    accepted = [
        row
        for row in expected.rows("aml_webhook_intake")
        if row["verdict"] == "accepted"
    ]
    keys = {row["object_id"]: (row["event_id"], row["sha256_hex"]) for row in accepted}
    deduped = interrupted(jobs.stream_aml_dedupe, DISTINCT_MESSAGES)
    assert sorted((row["event_id"], row["sha256_hex"]) for row in deduped) == sorted(
        set(keys.values())
    )
    assert all(
        keys[row["object_id"]] == (row["event_id"], row["sha256_hex"])
        for row in deduped
    )


def test_intake_uses_secret_parameter_without_persisting_it(lake, run, stored):
    secret = "made-up-rotated-secret"
    body = '{"id":  "é"}'
    deliveries = [r.webhook(body, signature=r.sign(body, secret)), r.webhook(body)]
    r.write_tables(lake.input_dir, bronze_objects=deliveries)
    verdicts = by("object_id", run(jobs.aml_webhook_intake, secret=secret))
    assert [verdicts[row["object_id"]]["http_status"] for row in deliveries] == [
        200,
        401,
    ]
    assert select_columns(stored(ACCEPTED_BODIES), "body") == [{"body": body}]
    assert secret not in str(
        [stored(t) for t in (ACCEPTED_BODIES, ACCEPTED_DELIVERIES, REJECTED_DELIVERIES)]
    )


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "bronze_objects.parquet").mkdir()
    assert jobs.stream_feed_volume(spark, tmp_path).collect() == []


def test_processing_time_trigger_picks_up_new_files_until_stopped(lake, run):
    def wait_for_commit(version):
        deadline = time.monotonic() + 120
        while lake.stored(FEED_VOLUME).version() < version:
            assert time.monotonic() < deadline, "the stream made no progress"
            time.sleep(0.2)

    r.write_tables(lake.input_dir, bronze_objects=[r.screening("e1")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run, jobs.stream_feed_volume, interval="1 second")
        try:
            wait_for_commit(1)
            r.write_tables(lake.input_dir, bronze_objects=[r.screening("e2")])
            wait_for_commit(2)
        finally:
            for query in lake.spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert select_columns(future.result(), "objects") == [{"objects": 2}]


def test_stream_from_partitioned_table_includes_partition_column(lake, tmp_path):
    r.write_tables(
        lake.input_dir, bronze_objects=[r.screening("e1"), r.fraud_request("d1")]
    )
    folder = tmp_path / "by source"
    lake.table("bronze_objects").write.parquet(
        f"{folder}/bronze_objects.parquet", partitionBy="source"
    )
    assert by("source", jobs.stream_feed_volume(lake.spark, folder)).keys() == {
        "aml",
        "fraud_req",
    }


def test_stream_uses_rocksdb_state_store_without_changing_session_config(lake, run):
    r.write_tables(lake.input_dir, bronze_objects=[r.screening("e1")])
    run(jobs.stream_aml_dedupe)
    assert "RocksDB" in lake.folder("checkpoints/recent_webhooks/offsets").read_text(
        "0"
    )
    assert "RocksDB" not in lake.spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
