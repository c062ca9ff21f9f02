"""Test write-audit-publish consumer views after passed, failed, interrupted and rolled-back runs."""

import json

import pytest

from lendlake import jobs
from lendlake.plans.decisions.evidence import SNAPSHOTS
from lendlake.plans.decisions.snapshots import ARTIFACTS, DECISION_RUNS
from lendlake.plans.decisions.verdicts import (
    DECISION_TIME_RULES,
    GATED_DECISIONS,
    QUALITY_EVIDENCE,
)
from lendlake.plans.marts.portfolio import PORTFOLIO_MART
from lendlake.plans.quality.alerts import ALERTS
from lendlake.plans.quality.daily_release import roll_back_release
from lendlake.plans.quality.markers import MARKERS
from lendlake.plans.quality.publication import create_publishable_views
from lendlake.plans.quality.runs import RUNS
from lendlake.plans.quality.stamps import STAMPED_DECISIONS
from tests.support import rows as r
from tests.support.brute_force import sha256
from tests.support.compare import by


@pytest.fixture
def visible(lake):
    """Return a reader for the consumer views, which are created once and must reflect later runs."""
    views = []

    def read_views():
        if not views:
            views.extend(
                create_publishable_views(lake.spark, lake.input_dir, lake.output_dir)
            )
        decisions, portfolio = (lake.spark.table(view).collect() for view in views)
        ids = sorted(row.decision_id for row in decisions)
        return ids, sum(row.decisions_total for row in portfolio)

    return read_views


@pytest.fixture
def deliver(lake):
    """Return a helper that writes one June day's decisions, warehouse copies and bureau run."""

    def write_daily_batch(day, *ids, copied=True, bureau_hour="01"):
        decisions = [
            r.decision(id_, f"2025-06-{day:02} 12:00", dq_run_id="old") for id_ in ids
        ]
        r.write_tables(
            lake.input_dir,
            decisions=decisions,
            warehouse_decisions=decisions if copied else [],
            ingestion_runs=[
                r.ingestion_run("aecb", f"2025-06-{day:02} {bureau_hour}:00")
            ],
        )
        return decisions

    return write_daily_batch


def test_passing_gate_publishes_checked_rows_and_failing_gate_leaves_views_unchanged(
    lake, run, visible, crash_before
):
    check_sql = "SELECT 1 FROM decisions WHERE requested_amount < 0"
    rules = [
        r.dq_rule_entry(layer, layer, sql_check=check_sql) for layer in ("gold", "mart")
    ]
    r.write_tables(
        lake.input_dir, decisions=[r.decision("d1")], reference_entries=rules
    )
    run(jobs.risk_portfolio_daily)
    assert visible() == ([], 0)
    run(jobs.dq_run_and_publish)
    r.write_tables(lake.input_dir, decisions=[r.decision("d2")])
    assert visible() == (["d1"], 1)
    with crash_before(RUNS):
        run(jobs.dq_run_and_publish)
    assert visible() == (["d1"], 1)
    run(jobs.dq_run_and_publish)
    r.write_tables(lake.input_dir, decisions=[r.decision("d3", amount=-1)])
    run(jobs.dq_run_and_publish)
    assert visible() == (["d1", "d2"], 2)
    assert by("decision_id", run(jobs.publishable_decisions)).keys() == {"d1", "d2"}


def test_restamped_decisions_are_published_without_duplicates(lake, run):
    decisions = [r.decision("stamped", dq_run_id="green"), r.decision("missed")]
    runs = [r.quality_run("green", "2025-06-26")]
    r.write_tables(lake.input_dir, decisions=decisions, dq_runs=runs)
    for _ in range(2):
        run(jobs.decisions_restamp)
    assert by("decision_id", run(jobs.publishable_decisions)).keys() == {
        "stamped",
        "missed",
    }


def test_release_skips_blocked_days_and_supports_rollback(
    lake, run, stored, visible, deliver
):
    deliver(1, "late", bureau_hour="02")
    run(jobs.gold_stamp_and_publish)
    assert visible() == ([], 0)
    deliver(2, "a")
    deliver(3, "b", "c")
    unreplicated_decisions = deliver(4, "uncopied", copied=False)
    report = sorted(tuple(row.values())[1:] for row in run(jobs.gold_stamp_and_publish))
    assert report == [
        ("gold-2025-06-01", 1, ["bureau_sla"], False, None, 0, 0),
        ("gold-2025-06-02", 1, [], True, "gold-2025-06-02", 1, 1),
        ("gold-2025-06-03", 2, [], True, "gold-2025-06-03", 2, 1),
        ("gold-2025-06-04", 1, ["warehouse"], False, "gold-2025-06-03", 2, 1),
    ]
    assert visible() == (["b", "c"], 2)
    assert by("dq_run_id", stored(ALERTS)).keys() == {
        "gold-2025-06-01",
        "gold-2025-06-04",
    }
    assert "uncopied" not in str(stored(ALERTS))

    rollback_kwargs = {"by": "on-call", "at": r.at("2025-06-04 08:00")}
    assert roll_back_release(lake, **rollback_kwargs) == "gold-2025-06-02"
    with pytest.raises(ValueError, match="no day was published before"):
        roll_back_release(lake, **rollback_kwargs)
    run(jobs.gold_stamp_and_publish)
    assert visible() == (["a"], 1)
    assert (len(stored(RUNS)), len(stored(STAMPED_DECISIONS))) == (4, 5)
    assert "on-call" in lake.runs.read().first().notes

    r.write_tables(lake.input_dir, warehouse_decisions=unreplicated_decisions)
    (retry,) = run(
        jobs.gold_stamp_and_publish, since=r.day("2025-06-04"), run_prefix="retry-"
    )
    assert retry["marker_run_id"] == "retry-2025-06-04"
    assert visible() == (["uncopied"], 1)


def test_interrupted_release_publishes_nothing_and_retries_without_duplicates(
    run, stored, visible, deliver, crash_before
):
    deliver(1, "a")
    run(jobs.gold_stamp_and_publish)
    deliver(2, "b", "c")
    deliver(3, "held", copied=False)
    for table in (RUNS, MARKERS):
        with crash_before(table):
            run(jobs.gold_stamp_and_publish)
        assert visible() == (["a"], 1)
    deliver(2, "unchecked")
    assert len(run(jobs.gold_stamp_and_publish)) == 3
    assert visible() == (["b", "c"], 2)
    tables = (STAMPED_DECISIONS, RUNS, PORTFOLIO_MART, ALERTS)
    assert [len(stored(table)) for table in tables] == [4, 3, 2, 1]


def test_decision_gate_snapshots_are_write_once_and_tamper_evident(
    lake, run, stored, crash_before
):
    unscored = [r.fraud_request("bad"), r.fraud_response("bad", body={"score": None})]
    decisions = [
        r.decision("good", amount=0, dq_run_id="old"),
        r.decision("bad", amount=-1),
    ]
    r.write_tables(lake.input_dir, decisions=decisions, bronze_objects=unscored)
    with crash_before(GATED_DECISIONS):
        run(jobs.decision_time_gate)
    snapshots = by("decision_id", stored(SNAPSHOTS))
    gate_results = by("decision_id", run(jobs.decision_time_gate))
    assert by("decision_id", stored(SNAPSHOTS)) == snapshots

    failures = [
        "gold_decision_requested_amount_positive",
        "silver_fraud_score_has_score",
    ]
    good = gate_results["good"]
    bad = gate_results["bad"]
    assert (good["decision_status"], bad["decision_status"]) == ("approved", "blocked")
    assert bad["sha256_hex"] == sha256(bad["payload"])
    summary = json.loads(bad["payload"])["dq_summary"]
    assert summary == {
        "dq_run_id": bad["dq_run_id"],
        "failures": failures,
        "must_pass": False,
        "rule_ids_checked": sorted(DECISION_TIME_RULES),
    }
    for table in (SNAPSHOTS, GATED_DECISIONS, DECISION_RUNS):
        assert by("dq_run_id", stored(table)).keys() == {
            good["dq_run_id"],
            bad["dq_run_id"],
        }
    assert [len(row["results"]) for row in stored(DECISION_RUNS)] == [4, 4]
    assert [row["failed_rule_ids"] for row in stored(ALERTS)] == [failures]
    assert len(stored(ARTIFACTS)) == 2
    assert all(row["verified"] for row in run(jobs.snapshot_replay_verify))

    tampered = [
        snapshots["bad"] | {"dq_summary": json.dumps(summary | {key: []})}
        for key in summary
    ]
    r.write_tables(lake.input_dir, decision_snapshots=tampered)
    replay_df = jobs.snapshot_replay_verify(lake.spark, lake.input_dir)
    assert [row.hash_matches for row in replay_df.collect()] == [False] * 4


def test_quality_evidence_reports_first_failed_check(lake, run, stored):
    run_ids = {"clean": "green", "run_not_green": "red", "no_run": "unknown"}
    decisions = [
        r.decision(verdict, dq_run_id=run_id) for verdict, run_id in run_ids.items()
    ]
    r.write_tables(
        lake.input_dir,
        decisions=[
            *decisions,
            r.decision("failed_at_decision", amount=-1, dq_run_id="green"),
        ],
        dq_runs=[
            r.quality_run("green", "2025-06-26", r.rule_result("warns", False, "WARN")),
            r.quality_run("red", "2025-06-26", *[r.rule_result("broken", False)] * 2),
        ],
    )
    run(jobs.decision_time_gate)
    r.write_tables(
        lake.input_dir,
        decisions=[r.decision("no_snapshot"), r.decision("not_verified")],
        decision_snapshots=[r.snapshot("wrong-hash", "not_verified")],
    )
    report = by("verdict", run(jobs.decision_quality_evidence))
    assert [row["decision_id"] for row in report.values()] == list(report)
    assert [report[verdict]["failed_rules"] for verdict in run_ids] == [
        [],
        ["broken"],
        None,
    ]
    assert len(stored(QUALITY_EVIDENCE)) == 6
