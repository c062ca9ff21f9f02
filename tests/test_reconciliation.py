import json
from decimal import Decimal

import pytest

from lendlake import jobs
from lendlake.plans.decisions.replay import replay_some
from lendlake.plans.quality.alerts import ALERTS
from lendlake.plans.quality.gate import RESULTS
from lendlake.plans.quality.markers import MARKERS
from lendlake.plans.quality.runs import RUNS
from lendlake.sources.findings import RECONCILIATION_LOG
from tests.support import rows as r
from tests.support.compare import by, select_columns

JUNE_25 = {"since": r.day("2025-06-25"), "until": r.day("2025-06-25")}


def ingestion_run_with_objects(source, bronze_object, timestamp):
    objects = [
        {"object_key": bronze_object["object_key"], "created_at": r.at(timestamp)}
    ]
    return r.ingestion_run(source, timestamp, objects=objects)


@pytest.fixture
def healthy(lake):
    ingestion_runs = [
        r.ingestion_run(feed, "2025-06-30 01:00")
        for feed in ("aecb", "internal_profile")
    ]
    r.write_tables(lake.input_dir, ingestion_runs=ingestion_runs)


@pytest.mark.usefixtures("healthy")
def test_gate_publishes_idempotently_and_blocks_gold_on_missing_audit_row(
    lake, run, stored, crash_before
):
    def read_markers():
        return {row["layer"]: row["last_green_run_id"] for row in stored(MARKERS)}

    with crash_before(RUNS):
        run(jobs.reconciled_publish_gate, run_id="good")
    assert not lake.stored(MARKERS).exists()
    checks = run(jobs.reconciled_publish_gate, run_id="good")
    assert run(jobs.reconciled_publish_gate, run_id="good") == checks
    assert {row["published"] for row in checks} == {True}
    assert (len(stored(RUNS)), len(stored(RESULTS)), stored(ALERTS)) == (
        1,
        len(checks),
        [],
    )
    assert read_markers() == dict.fromkeys(
        ("silver", "gold", "mart", "cross_db"), "good"
    )

    r.write_tables(lake.input_dir, bronze_objects=[r.bureau_file("never-audited")])
    checks = run(jobs.reconciled_publish_gate, run_id="bad")
    assert [row["check_id"] for row in checks if row["blocking"]] == ["bronze_audit"]
    assert read_markers() == {
        "silver": "bad",
        "gold": "good",
        "mart": "good",
        "cross_db": "good",
    }
    assert [row["failed_rule_ids"] for row in stored(ALERTS)] == [["bronze_audit"]]
    assert {row["run_id"] for row in stored(RECONCILIATION_LOG)} == {"bad"}


_UNTAGGED_OBJECT = r.bronze_object("fraud_res", {})


@pytest.mark.usefixtures("healthy")
@pytest.mark.parametrize(
    ("kind", "fault", "published"),
    [
        (
            "catalogue",
            {
                "reference_entries": [
                    r.dq_rule_entry("one", "bronze", sql_metric="SELECT 1")
                ]
            },
            {"silver", "cross_db"},
        ),
        (
            "shipped",
            {"known_customers": [r.customer(key, emirates_id="same") for key in "ab"]},
            {"cross_db"},
        ),
        (
            "contract",
            {
                "bronze_objects": [_UNTAGGED_OBJECT],
                "ingestion_runs": [
                    ingestion_run_with_objects(
                        "fraud", _UNTAGGED_OBJECT, "2025-06-25 10:00"
                    )
                ],
            },
            {"cross_db"},
        ),
    ],
)
def test_each_failure_kind_blocks_gold_and_marts(
    lake, run, stored, kind, fault, published
):
    r.write_tables(lake.input_dir, **fault)
    checks = run(jobs.reconciled_publish_gate)
    assert [row["kind"] for row in checks if row["blocking"]] == [kind]
    assert {row["layer"] for row in stored(MARKERS)} == published


def test_date_range_filters_results_but_matches_records_outside_range(lake, run):
    boundary = r.screening("straddling", when="2025-06-25 23:59")
    inside = r.screening("inside")
    outside = r.screening("outside", when="2025-06-26")
    calls = [
        make_event(day, f"{day} 10:00")
        for day in ("2025-06-24", "2025-06-25")
        for make_event in (r.fraud_request, r.fraud_response)
    ]
    r.write_tables(
        lake.input_dir,
        bronze_objects=[boundary, inside, outside, *calls],
        ingestion_runs=[
            ingestion_run_with_objects("aml", boundary, "2025-06-26 00:01")
        ],
        decisions=[r.decision("in"), r.decision("out", "2025-06-26")],
    )
    unmatched_df = jobs.bronze_audit_parity(lake.spark, lake.input_dir, **JUNE_25)
    assert (
        by("object_key", unmatched_df).keys()
        == by("object_key", [inside, *calls[2:]]).keys()
    )
    for job in (
        jobs.bronze_silver_row_parity,
        jobs.silver_gold_parity,
        jobs.warehouse_checksum_parity,
    ):
        assert {row["day"] for row in run(job, **JUNE_25)} == {JUNE_25["since"]}
    empty_range_checks = run(jobs.reconcile_cross_store, until=r.day("2025-06-23"))
    assert {row["hold_publication"] for row in empty_range_checks} == {False}


def test_daily_replay_keeps_duplicates_and_orphans_without_history_rescan(
    lake, run, monkeypatch
):
    input_files = []

    def spy_on_replay(snapshots, objects):
        input_files.extend(snapshots.inputFiles())
        return replay_some(snapshots, objects)

    monkeypatch.setattr(
        "lendlake.plans.reconciliation.cross_store.replay_some", spy_on_replay
    )
    # Synthetic snapshots: no hash matches, so every replayed row counts as a failure.
    recent = [
        r.snapshot("twice", "d"),
        r.snapshot("twice", "d"),
        r.snapshot("unlinked", None),
    ]
    excluded = [
        r.snapshot("old", "d", "2025-06-01 10:00"),
        r.snapshot("x", "d", snapshot_ts=None),
    ]
    r.write_tables(lake.input_dir, decision_snapshots=recent + excluded)
    assert by("check_name", run(jobs.reconcile_cross_store))["replay"][
        "failures"
    ] == len(recent)
    assert input_files
    assert not any("decision_snapshots" in file for file in input_files)


def test_replay_sample_reaches_target_size_when_initial_sample_is_too_small(
    lake, run, monkeypatch
):
    monkeypatch.setattr(
        "lendlake.plans.reconciliation.cross_store.SPARE_DEVIATIONS", -3
    )
    r.write_tables(
        lake.input_dir, decision_snapshots=[r.snapshot(f"s{n}", "d") for n in range(60)]
    )
    (result,) = run(jobs.snapshot_replay_sample, share=Decimal("0.5"))
    assert (
        result["sampled"]
        == result["mismatches"]
        == len(set(result["sampled_ids"]))
        == 30
    )
    assert result["mismatch_ids"] == result["sampled_ids"][:20]


def test_duplicate_warehouse_row_fails_mart_parity_and_raises_alert(lake, run, stored):
    matching = [r.decision("a", amount="0.01"), r.decision("b", amount="0.02")]
    dup = r.decision("c", "2025-06-26")
    r.write_tables(
        lake.input_dir,
        decisions=[*matching, dup],
        warehouse_decisions=[*matching, dup, dup],
    )
    (parity,) = run(jobs.mart_warehouse_parity, **JUNE_25)
    assert (parity["standing"], parity["left_avg_amount"]) == (
        "agrees",
        Decimal("0.02"),
    )
    assert not lake.stored(ALERTS).exists()
    mismatched_columns = by("standing", run(jobs.mart_warehouse_parity))["differs"][
        "differing"
    ]
    assert mismatched_columns == ["approvals_total", "decisions_total"]
    assert select_columns(stored(ALERTS), "violations") == [{"violations": 1}]


def test_source_fails_parity_when_snapshot_inputs_do_not_match_silver(
    lake, run, stored
):
    def make_snapshot(snapshot_id, event_id, status, snapshot_ts="2025-06-30"):
        aml_input = {
            "aml_event_id": event_id,
            "status": status,
            "screening_ts": "2025-06-25 14:00:00+04",
        }
        return r.snapshot(
            snapshot_id, "d", snapshot_ts, inputs=json.dumps({"aml": aml_input})
        )

    snapshots = [
        make_snapshot("agrees", "e1", "clear"),
        make_snapshot("differs", "e1", "match"),
        make_snapshot("updated_since", "e1", "match", "2025-06-24"),
        make_snapshot("missing_in_silver", "e2", "clear"),
    ]
    r.write_tables(
        lake.input_dir, bronze_objects=[r.screening("e1")], decision_snapshots=snapshots
    )
    verdicts = run(jobs.snapshot_input_parity)
    assert [row["verdict"] == row["snapshot_id"] for row in verdicts] == [True] * 4
    logged = {
        row["subject"]: (row["discrepancy"], row["passed"])
        for row in stored(RECONCILIATION_LOG)
    }
    assert logged == {
        "aecb": (0, True),
        "aml": (2, False),
        "internal_profile": (0, True),
    }
