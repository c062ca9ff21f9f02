"""Feed freshness, arrival and reliability SLA checks, based on the ingestion audit log."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lendlake.defaults import AS_OF, LOCAL_UTC_OFFSET_HOURS, TODAY
from lendlake.functions.sql import exprs, literal, literals, map_of
from lendlake.functions.times import day_of, elapsed
from lendlake.operators.ordered import with_totals_before
from lendlake.sources.findings import ANOMALY_LOG, log_findings
from lendlake.sources.lake import Lake

# The local hour by which each daily feed is due.
DEADLINE_HOURS = {"aecb": 6, "internal_profile": 2}

# Backfills reprocess old deliveries, so they do not show whether a feed is still delivering.
IS_LIVE_RUN = "NOT trigger_type <=> 'backfill'"


def source_freshness(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    warn_after_minutes: float = 1440.0,
) -> DataFrame:
    """Report per source the time since the last successful run and the longest gap between them."""
    lake = Lake(spark, input_dir, output_dir)
    now = literal(as_of)
    success_at = (
        f"IF(status = 'SUCCEEDED' AND ended_at <= {now}, ended_at, NULL) AS success_at"
    )
    runs = with_totals_before(
        lake.table("ingestion_runs")
        .filter(f"started_at <= {now} AND {IS_LIVE_RUN}")
        .selectExpr("source", "run_id", "status", success_at),
        ["source"],
        ["success_at", "run_id"],
        previous_success_at=("max", "success_at"),
    )
    minute = timedelta(minutes=1)
    report = runs.groupBy("source").agg(
        *exprs(
            "max(success_at) AS last_success_at",
            f"{elapsed('max(success_at)', now, minute)} AS age_minutes",
            f"max({elapsed('previous_success_at', 'success_at', minute)}) AS longest_gap_minutes",
            "count_if(status = 'FAILED') AS failed_runs",
            "count_if(status = 'STARTED') AS open_runs",
        )
    )
    return log_findings(
        lake.stored(ANOMALY_LOG),
        report,
        detector_id="source",
        method="'freshness'",
        severity=f"IF(age_minutes <= {literal(warn_after_minutes)}, 'info', 'warn')",
        observed_value="age_minutes",
    )


def feed_arrival_sla(
    spark: SparkSession,
    input_dir: str,
    *,
    since: date = date(2025, 1, 1),
    today: date = TODAY,
) -> DataFrame:
    """Classify each daily feed as on time, late or missing for every local day."""
    local_day = f"{day_of('started_at', LOCAL_UTC_OFFSET_HOURS)} AS run_day"
    success = f"status = 'SUCCEEDED' AND {IS_LIVE_RUN}"
    days_with_runs = (
        Lake(spark, input_dir)
        .table("ingestion_runs")
        .filter(f"source IN ({literals(DEADLINE_HOURS)})")
        .groupBy(*exprs("source", local_day))
        .agg(
            *exprs(
                f"count_if({success}) AS n",
                f"min(started_at) FILTER (WHERE {success}) AS at",
            )
        )
    )
    # Fill date gaps by expanding each day with runs to cover the days until the next run.
    gap_end = "date_sub(lead(run_day) OVER (PARTITION BY source ORDER BY run_day), 1)"
    calendar = (
        days_with_runs.selectExpr(
            "*",
            f"greatest(run_day, {literal(since)}) AS first_day",
            f"least({gap_end}, {literal(today)}) AS last_day",
        )
        .filter("first_day <= last_day")
        .selectExpr("*", "explode(sequence(first_day, last_day)) AS local_day")
    )
    hour = f"{map_of(DEADLINE_HOURS, 'string, int')}[source]"
    deadline = (
        f"(unix_date(local_day) * 24L + {hour} - {LOCAL_UTC_OFFSET_HOURS}) * 3600"
    )
    return calendar.selectExpr(
        "source",
        "local_day",
        "IF(local_day = run_day, n, 0) AS successes",
        "IF(local_day = run_day, at, NULL) AS first_success_at",
        f"""CASE WHEN local_day != run_day OR at IS NULL THEN 'missing'
                 WHEN unix_seconds(at) < {deadline} THEN 'on_time' ELSE 'late' END AS standing""",
    )


def ingestion_reliability_daily(
    spark: SparkSession, input_dir: str, *, target: Decimal = Decimal("0.995")
) -> DataFrame:
    """Compare each source's daily run success rate with the target.

    In-progress runs are excluded. ``repeat_failures`` counts failures that immediately follow
    another failure of the same source, which is the alerting condition.
    """
    ended_runs = (
        Lake(spark, input_dir)
        .table("ingestion_runs")
        .filter(f"status != 'STARTED' AND {IS_LIVE_RUN}")
        .selectExpr("source", "started_at", "run_id", "status")
    )
    latest_run = ("max", "struct(started_at, run_id, status)")
    success_count = "count_if(status = 'SUCCEEDED')"
    return (
        with_totals_before(
            ended_runs, ["source"], ["started_at", "run_id"], previous=latest_run
        )
        .groupBy(*exprs("source", f"{day_of('started_at')} AS day"))
        .agg(
            *exprs(
                "count(*) AS runs",
                f"{success_count} / count(*) AS success_rate",
                f"{success_count} >= count(*) * {literal(target)} AS on_target",
                "count_if(status = 'FAILED' AND previous.status = 'FAILED') AS repeat_failures",
            )
        )
    )
