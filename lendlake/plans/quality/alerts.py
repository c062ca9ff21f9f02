"""Alerts for data quality runs. Alerts contain rule IDs and counts, never row-level data."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lendlake.plans.quality.runs import BLOCKING_RESULTS, all_runs
from lendlake.sources.folders import create_small_df
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec

ALERTS = TableSpec(
    "quality/alerts",
    key=("dq_run_id",),
    columns="""
        dq_run_id string, executed_at timestamp, verdict string, run_scope string,
        failed_rule_ids array<string>, violations bigint, subject string, message string""",
)


def build_run_alerts(runs: DataFrame, include_passing: bool = False) -> DataFrame:
    """Build an alert for each run that failed a must-pass rule, or all if ``include_passing``."""
    run_results = runs.selectExpr("*", f"{BLOCKING_RESULTS} AS blocking")
    if not include_passing:
        run_results = run_results.filter("size(blocking) > 0")
    summaries = run_results.selectExpr(
        "dq_run_id",
        "executed_at",
        """CASE WHEN size(blocking) > 0 THEN 'FAIL'
                WHEN status = 'succeeded' THEN 'PASS' ELSE 'INCOMPLETE' END AS verdict""",
        "run_scope",
        "sort_array(array_distinct(blocking.rule_id)) AS failed_rule_ids",
        "aggregate(blocking, 0L, (n, r) -> n + coalesce(r.violation_count, 0)) AS violations",
    )
    return summaries.selectExpr(
        "*",
        "format_string('Quality run %s: %s', left(dq_run_id, 8), verdict) AS subject",
        """format_string('Quality run %s ended %s. Failed must-pass rules: %s.', dq_run_id, verdict,
                         IF(size(failed_rule_ids) = 0, 'none', array_join(failed_rule_ids, ', ')))
           AS message""",
    )


def alert_on_reconciliation_failures(
    lake: Lake, run_id: str, as_of: datetime, failure_counts: Mapping[str, int]
) -> None:
    """Store an alert listing the failed reconciliation checks, if any."""
    if failed := sorted(name for name, count in failure_counts.items() if count):
        alert = {
            "dq_run_id": run_id,
            "executed_at": as_of,
            "verdict": "FAIL",
            "failed_rule_ids": failed,
            "violations": sum(failure_counts.values()),
            "subject": f"Reconciliation {run_id[:8]}: FAIL",
            "message": f"Reconciliation {run_id} found differences. Failed: {', '.join(failed)}.",
        }
        lake.stored(ALERTS).append(create_small_df(lake.spark, [alert], ALERTS.columns))


def raise_alert(
    lake: Lake,
    run_id: str,
    subject: str,
    identifiers: Sequence[str],
    violation_count: int = 0,
) -> None:
    """Store a failure alert once per run ID. ``identifiers`` do not have to be rule IDs."""
    alert = {
        "dq_run_id": run_id,
        "executed_at": datetime.now(UTC),
        "verdict": "FAIL",
        "failed_rule_ids": sorted(identifiers),
        "violations": violation_count,
        "subject": subject,
        "message": f"{subject}: {', '.join(sorted(identifiers))}.",
    }
    lake.stored(ALERTS).append(
        create_small_df(lake.spark, [alert], ALERTS.columns), run_id
    )


def dq_run_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    include_passing: bool = False,
) -> DataFrame:
    """Summarise each quality run with failed must-pass rules as an alert, stored once per run."""
    lake = Lake(spark, input_dir, output_dir)
    alerts = build_run_alerts(all_runs(lake), include_passing)
    lake.stored(ALERTS).insert_absent(alerts)
    return alerts
