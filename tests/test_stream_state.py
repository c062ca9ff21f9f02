"""Tests for streaming state eviction, late-arriving data, and lag and backlog monitoring."""

import random
import time

import pytest

from lendlake import jobs
from lendlake.streaming import pairing
from lendlake.streaming.pairing import BUREAU_ARRIVALS, FRAUD_CALLS
from lendlake.streaming.progress import stream_progress
from tests.support import rows as r
from tests.support.compare import by, select_columns


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings({"spark.sql.shuffle.partitions": 2})


@pytest.fixture
def state_rows(lake):
    """Return a helper that gets state row counts per batch and asserts no late row was dropped."""

    def get_state_row_counts(stream):
        batches = (
            stream_progress(lake)
            .filter(f"stream = '{stream}'")
            .orderBy("batch_id")
            .collect()
        )
        assert not any(batch.dropped_as_late for batch in batches)
        return [batch.state_rows for batch in batches]

    return get_state_row_counts


def test_fraud_pairing_emits_timeouts_once_bounds_state_and_matches_late_responses(
    lake, run, stored, state_rows, crash_before
):
    for day in range(1, 5):
        ts = f"2025-06-0{day} 10:00:0"
        calls = [
            r.fraud_request(f"{name}{day}", f"{ts}0") for name in ("quick", "lost")
        ]
        response = r.fraud_response(f"quick{day}", f"{ts}3")
        r.write_tables(lake.input_dir, bronze_objects=[*calls, response])
    with crash_before(FRAUD_CALLS.timeouts):
        run(jobs.stream_fraud_pairing, files_per_batch=1)
    late_responses = [
        r.fraud_response(name, "2025-06-01 10:00:01") for name in ("lost1", "quick1")
    ]
    r.write_tables(lake.input_dir, bronze_objects=late_responses)
    calls = by("decision_id", run(jobs.stream_fraud_pairing, files_per_batch=1))

    latencies = [
        calls[name]["latency_ms"] for name in ("lost1", "quick1", "lost2", "quick4")
    ]
    assert latencies == [1000, 1000, None, 3000]
    assert not calls["lost4"]["fraud_present"]
    assert by("decision_id", stored(FRAUD_CALLS.timeouts)).keys() == {
        "lost1",
        "lost2",
        "lost3",
    }
    initial_size, *later_sizes = state_rows("fraud_calls_join")
    assert later_sizes[-1] == initial_size == max(later_sizes) / 2


def test_hot_key_bypasses_stream_join_and_still_matches_responses(
    lake, run, stored, state_rows, monkeypatch
):
    monkeypatch.setattr(pairing, "MAX_EVENTS_PER_SLOT", 3)
    ts = "2025-06-01 10:00:0"
    hot_key_events = [r.fraud_request("hot", f"{ts}2") for _ in range(20)]
    hot_key_events += [r.fraud_response("hot", f"{ts}1") for _ in range(20)]
    late_events = [
        r.fraud_request("hot", "2025-06-01 09:59:59"),
        r.fraud_response("hot", f"{ts}3"),
    ]
    for objects in (
        hot_key_events,
        late_events,
        [r.fraud_request("next", "2025-06-02")],
    ):
        r.write_tables(lake.input_dir, bronze_objects=objects)
    calls = run(jobs.stream_fraud_pairing, files_per_batch=1)
    assert sorted(row["latency_ms"] or 0 for row in calls) == [0, *[1000] * 20, 2000]
    assert state_rows("fraud_calls_join")[0] == 20
    assert stored(FRAUD_CALLS.timeouts) == []


def test_late_approval_matches_on_time_bureau_report(lake, run, stored):
    def ingest_report(emirates_id, day):
        file = r.bureau_file(day, r.subject(emirates_id), when=f"2025-06-{day}")
        r.write_tables(lake.input_dir, bronze_objects=[file])
        return by("decision_id", run(jobs.stream_bureau_arrivals))

    r.write_tables(lake.input_dir, known_customers=[r.customer("c1", emirates_id="p1")])
    ingest_report("other", "10")
    approvals = [
        r.decision_without_bureau(key, "2025-06-05", 1, customer_key=key)
        for key in ("c1", "nobody")
    ]
    r.write_tables(lake.input_dir, decisions=approvals)
    run(jobs.stream_bureau_arrivals)
    assert ingest_report("p1", "12")["c1"]["arrived_at"] == r.at("2025-06-12")
    assert ingest_report("other", "30")["nobody"]["state"] == "unmatched"
    assert select_columns(stored(BUREAU_ARRIVALS.timeouts), "decision_id") == [
        {"decision_id": "nobody"}
    ]


def test_duplicates_are_dropped_after_state_eviction(lake, run, state_rows):
    def write_events(ts, *event_ids):
        r.write_tables(
            lake.input_dir, bronze_objects=[r.screening(e, when=ts) for e in event_ids]
        )

    write_events("2025-01-01", *["storm"] * 50, "a")
    write_events("2025-01-02", "a")
    write_events("2025-03-01", "b")
    write_events("2025-06-01", "storm")
    write_events("2025-01-03", "a", "very late")
    deduped = by("event_id", run(jobs.stream_aml_dedupe, files_per_batch=1))
    assert deduped.keys() == {"storm", "a", "b", "very late"}
    assert deduped["very late"]["received_at"] == r.at("2025-01-03")
    initial_size, *later_sizes = state_rows("recent_webhooks")
    assert (initial_size, min(later_sizes)) == (2, 1)


def test_records_lag_and_backlog_per_batch(lake, run):
    for minutes in (("30", "49", "50"), ("55",)):
        arrivals = [
            r.screening(minute, when=f"2025-06-30 17:{minute}") for minute in minutes
        ]
        r.write_tables(lake.input_dir, bronze_objects=arrivals)
    run(jobs.stream_promotion_lag, files_per_batch=1)
    assert sorted(tuple(row.values()) for row in run(jobs.stream_promotion_lag)) == [
        (0, 0, 0, None, None, True),
        (1, 3, 2, 30, 10, False),
        (2, 1, 0, 5, 5, True),
    ]
