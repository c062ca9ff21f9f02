"""Write-audit-publish for daily decisions: store each day, validate it, then expose it.

Each day has its own run, but the checks are independent across days, so any number of days is
processed in one pass. A day is complete once its run is stored, and all prior steps are idempotent.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, explode, expr

from lendlake.defaults import TODAY
from lendlake.functions.sql import exprs, literal
from lendlake.functions.times import DateRange, day_of
from lendlake.operators.fingerprints import unordered_checksums
from lendlake.plans.marts.portfolio import PORTFOLIO_MART, portfolio_by_day
from lendlake.plans.monitoring.service_levels import feed_arrival_sla
from lendlake.plans.quality.alerts import ALERTS, build_run_alerts
from lendlake.plans.quality.markers import (
    MARKERS,
    current_marker_run_id,
    latest_green_markers,
    roll_back_marker,
)
from lendlake.plans.quality.runs import BLOCKING_RESULTS, GREEN, RUNS, green_runs
from lendlake.plans.quality.stamps import STAMPED_DECISIONS, store_stamped_decisions
from lendlake.plans.reconciliation.parity import CHECKSUM_COLUMNS
from lendlake.session import run_concurrently
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake

_DAY = day_of("requested_at")
_IS_DAILY = "get_json_object(run_scope, '$.gate') = 'daily'"


def gold_stamp_and_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    since: date | None = None,
    until: date | None = None,
    today: date = TODAY,
    run_prefix: str = "gold-",
) -> DataFrame:
    """Store each day's decisions stamped with their quality run ID, and publish the days that pass.

    A day passes if the bureau file met its SLA and the warehouse matches the stored decisions. Its
    mart rows are then built, and the gold and mart markers advance together. A failed day raises
    an alert and leaves the views unchanged. The run ID is ``run_prefix`` followed by the date.
    Completed runs are skipped, so use a different prefix to revalidate a day after a fix.
    """
    lake = Lake(spark, input_dir, output_dir)
    days = DateRange(since, until)
    runs_table = lake.stored(RUNS)
    run_id_expr = f"concat({literal(run_prefix)}, {_DAY})"
    date_filter = days.hold("requested_at")

    def filter_pending(df: DataFrame) -> DataFrame:
        if not runs_table.exists():
            return df
        # Safe to broadcast: at most one row per calendar day.
        completed_days = broadcast(_daily_runs(lake, run_prefix).select("day"))
        return df.join(completed_days, expr(f"{_DAY} = day"), "left_anti")

    store_stamped_decisions(
        lake, filter_pending(lake.table("decisions").filter(date_filter)), run_id_expr
    )
    stamped_df = (
        lake.stored(STAMPED_DECISIONS)
        .read()
        .filter(f"{date_filter} AND dq_run_id = {run_id_expr}")
    )
    audit_runs = materialize(
        _audit_daily_rows(lake, filter_pending(stamped_df), days, today)
    )

    passed_runs = audit_runs.filter(GREEN).selectExpr("day AS as_of_date", "dq_run_id")
    mart_df = portfolio_by_day(filter_pending(stamped_df), lake.table("dq_runs"))
    run_concurrently(
        spark,
        partial(
            lake.stored(PORTFOLIO_MART).upsert, mart_df.join(passed_runs, "as_of_date")
        ),
        partial(lake.stored(ALERTS).insert_absent, build_run_alerts(audit_runs)),
    )
    runs_table.append(audit_runs)
    _advance_markers(lake, _daily_runs(lake, run_prefix))
    return _build_release_report(lake, _daily_runs(lake, run_prefix)).filter(
        days.include("day")
    )


def roll_back_release(lake: Lake, *, by: str, at: datetime) -> str:
    """Roll the gold and mart markers back to the previously published day and return its run ID.

    Logs who requested the rollback and deletes no runs or rows. See ``roll_back_marker`` for ``at``.
    """
    published_runs = green_runs(lake.stored(RUNS).read().filter(_IS_DAILY), "gold")
    history = published_runs.selectExpr(
        "*", "lag(dq_run_id) OVER (ORDER BY executed_at, dq_run_id) back"
    )
    current_run = history.filter(
        f"dq_run_id = {literal(current_marker_run_id(lake, 'gold'))}"
    ).first()
    if not current_run or not current_run.back:
        raise ValueError(
            "no day was published before the run that the gold marker names"
        )
    roll_back_marker(lake, "gold", current_run.back, by=by, at=at, along_with=["mart"])
    return current_run.back


def _daily_runs(lake: Lake, run_prefix: str) -> DataFrame:
    runs = lake.stored(RUNS).read().filter(_IS_DAILY)
    dated_runs = runs.selectExpr(
        "*", "try_cast(get_json_object(run_scope, '$.day') AS date) AS day"
    )
    return dated_runs.filter(f"dq_run_id = concat({literal(run_prefix)}, day)")


def _audit_daily_rows(
    lake: Lake, stamped_df: DataFrame, days: DateRange, today: date
) -> DataFrame:
    """Return one quality run per day of stamped rows, with ``executed_at`` at the end of the day."""

    def compute_daily_checksums(df: DataFrame, *by: str) -> DataFrame:
        dated_df = df.selectExpr("*", f"{_DAY} AS day")
        return unordered_checksums(dated_df, ["day", *by], CHECKSUM_COLUMNS)

    warehouse_checksums = compute_daily_checksums(
        lake.table("warehouse_decisions").filter(days.hold("requested_at"))
    )
    bureau_sla = feed_arrival_sla(lake.spark, lake.input_dir, today=today).filter(
        "source = 'aecb'"
    )
    checks_df = (
        compute_daily_checksums(stamped_df, "dq_run_id")
        .join(
            warehouse_checksums.toDF("day", "copied_rows", "copied_sum"), "day", "left"
        )
        .join(bureau_sla.selectExpr("local_day AS day", "standing"), "day", "left")
        .selectExpr(
            "*", "standing <=> 'on_time' AS on_time", "checksum <=> copied_sum AS same"
        )
    )

    def build_result_expr(
        rule_id: str, layer: str, passed_expr: str, violations_expr: str
    ) -> str:
        return f"""struct('{rule_id}' AS rule_id, 'MUST_PASS' AS severity, '{layer}' AS layer,
                          {passed_expr} AS passed, bigint({violations_expr}) AS violation_count)"""

    return checks_df.selectExpr(
        "day",
        "dq_run_id",
        "timestamp_micros((unix_date(day) + 1) * 86400000000 - 1) AS executed_at",
        "to_json(struct('daily' AS gate, day)) AS run_scope",
        "'succeeded' AS status",
        "'gold' AS publish_layer",
        f"""array({build_result_expr("bureau_sla", "silver", "on_time", "NOT on_time")},
                  {build_result_expr("warehouse", "cross_db", "same", "abs(row_count - nvl(copied_rows, 0))")})
            AS results""",
        "array(struct('warehouse' AS name, 'cross_db' AS layer, same AS passed)) reconciliations",
    )


def _advance_markers(lake: Lake, runs: DataFrame) -> None:
    """Advance the gold and mart markers atomically, once per run so reruns don't undo a rollback."""
    gold_markers = latest_green_markers(runs)
    latest_marker = gold_markers.first()
    markers = gold_markers.withColumn("layer", explode(expr("array('gold', 'mart')")))
    lake.stored(MARKERS).upsert(
        markers, latest_marker and latest_marker.last_green_run_id
    )


def _build_release_report(lake: Lake, runs: DataFrame) -> DataFrame:
    """Report each run's outcome and the row counts visible to consumers after it.

    The unpartitioned window is acceptable because there is only one row per day.
    """
    for count_column, spec in (
        ("stamped", STAMPED_DECISIONS),
        ("mart_rows", PORTFOLIO_MART),
    ):
        counts = (
            lake.stored(spec)
            .read()
            .groupBy("dq_run_id")
            .agg(*exprs(f"count(*) AS {count_column}"))
        )
        runs = runs.join(counts, "dq_run_id", "left").fillna(0, [count_column])
    published_expr = f"IF({GREEN}, struct(day, dq_run_id, stamped, mart_rows), NULL)"
    return runs.selectExpr(
        "*", f"max({published_expr}) OVER (ORDER BY day) AS marker"
    ).selectExpr(
        "day",
        "dq_run_id",
        "stamped",
        f"sort_array({BLOCKING_RESULTS}.rule_id) AS failed_checks",
        f"{GREEN} AS published",
        "marker.dq_run_id AS marker_run_id",
        "coalesce(marker.stamped, 0) AS visible_decisions",
        "coalesce(marker.mart_rows, 0) AS visible_mart_rows",
    )
