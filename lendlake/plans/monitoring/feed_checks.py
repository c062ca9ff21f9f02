"""Data quality checks that validate each feed against its provider's SLA."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.identifiers import (
    EMIRATES_ID_FORMAT,
    PHONE_FORMAT,
    matches_format,
)
from lendlake.functions.sql import exprs, literal
from lendlake.functions.times import day_of, elapsed
from lendlake.operators.baselines import array_mean, array_median, with_preceding_days
from lendlake.plans.ingest.bureau import BUREAU, parse_bureau_files
from lendlake.plans.ingest.fraud import FRAUD
from lendlake.plans.ingest.profiles import PROFILES, parse_export_lines
from lendlake.plans.ingest.screenings import SCREENINGS
from lendlake.plans.monitoring.drift import PERCENTILE_ACCURACY
from lendlake.sources.lake import Lake

# SLA thresholds agreed with the providers.
MIN_PARSE_RATE = 0.999
MAX_NULL_SCORE_RISE = 0.05
MAX_EXPORT_SIZE_DRIFT = Decimal("0.2")
SLOW_FRAUD_CALL_MS = 800
MAX_SLOW_CALL_RATE = 0.01
SCREENING_DUE_SECONDS = 60
MAX_LATE_SCREENING_RATE = Decimal("0.001")

_CALL_TIMES = ("provider_request_ts", "provider_response_ts")
_LATENCY_MS = elapsed(*_CALL_TIMES, timedelta(milliseconds=1))


def bureau_file_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that every bureau file has a batch ID and a subject parse rate of at least 99.9%."""
    return file_quality(BUREAU.objects(Lake(spark, input_dir)))


def file_quality(objects: DataFrame) -> DataFrame:
    """Return one check result per bureau file. Unreadable files report zero subjects."""
    identified_count = "size(filter(subjects, s -> s.emirates_id IS NOT NULL))"
    files = parse_bureau_files(objects).selectExpr(
        "object_id",
        "error IS NULL AS readable",
        "IF(error IS NULL, size(subjects), 0L) AS subjects",
        f"IF(error IS NULL, {identified_count}, 0L) AS parsed_rows",
        "error IS NULL AND batch_id IS NOT NULL AS has_batch_id",
    )
    parse_rate = "try_divide(parsed_rows, subjects)"
    return files.selectExpr(
        "* EXCEPT (has_batch_id)",
        f"{parse_rate} AS parse_rate",
        "has_batch_id",
        f"has_batch_id AND ({parse_rate} >= {literal(MIN_PARSE_RATE)}) IS NOT FALSE AS passed",
    )


def bureau_null_score_spikes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag days when the bureau score null rate spikes above the previous week's mean."""
    daily = (
        BUREAU.conformed(
            Lake(spark, input_dir, output_dir), "report_ts", "bureau_score"
        )
        .filter("report_ts IS NOT NULL")
        .groupBy(*exprs(f"{day_of('report_ts')} AS day"))
        .agg(
            *exprs(
                "count(*) AS reports",
                "count_if(bureau_score IS NULL) / count(*) AS null_rate",
            )
        )
    )
    baseline = array_mean("preceding")
    return with_preceding_days(daily, "day", "null_rate", 7).selectExpr(
        *daily.columns,
        f"{baseline} AS baseline_rate",
        f"(round(null_rate - {baseline}, 9) > {literal(MAX_NULL_SCORE_RISE)}) IS TRUE AS spike",
    )


def profile_snapshot_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each daily profile export for unique IDs, valid formats and a plausible row count."""
    return export_quality(PROFILES.objects(Lake(spark, input_dir)))


def export_quality(objects: DataFrame) -> DataFrame:
    """Return one result per snapshot date, comparing its row count with the prior week's median."""
    lines = parse_export_lines(objects).filter("snapshot_date IS NOT NULL")
    by_uuid = lines.groupBy(
        *exprs(
            "snapshot_date",
            "position > 0 AND error IS NULL AS whole",
            "lower(internal_uuid) AS uuid",
        )
    ).agg(
        *exprs(
            "count(*) AS copies",
            f"count_if(NOT {matches_format('phone_e164', PHONE_FORMAT)}) AS bad_phones",
            f"count_if(NOT {matches_format('emirates_id', EMIRATES_ID_FORMAT)}) AS bad_ids",
        )
    )
    daily = by_uuid.groupBy("snapshot_date").agg(
        *exprs(
            "sum(IF(whole, copies, 0)) AS records",
            "sum(IF(whole AND uuid IS NULL, copies, 0)) AS null_uuids",
            "count_if(whole AND uuid IS NOT NULL AND copies > 1) AS repeated_uuids",
            "sum(IF(whole, bad_phones, 0)) AS bad_phones",
            "sum(IF(whole, bad_ids, 0)) AS bad_ids",
        )
    )
    checked = with_preceding_days(daily, "snapshot_date", "records", 7).selectExpr(
        *daily.columns,
        "null_uuids + repeated_uuids + bad_phones + bad_ids = 0 AS must_pass",
        f"{array_median('preceding')} AS median_records",
    )
    median = "CAST(median_records AS decimal(20,1))"
    tolerance = f"{median} * {literal(MAX_EXPORT_SIZE_DRIFT)}"
    return checked.selectExpr(
        "*", f"(abs(records - {median}) > {tolerance}) IS TRUE AS drifted"
    )


def fraud_coverage_daily(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check daily that every approval has a fraud score and the slow call rate meets the SLA."""
    return fraud_coverage(Lake(spark, input_dir, output_dir))


def fraud_coverage(lake: Lake) -> DataFrame:
    """Return daily counts of approvals without a fraud score and of slow scoring calls."""
    calls = FRAUD.conformed(lake, "decision_id", *_CALL_TIMES)
    latencies = calls.selectExpr("decision_id", f"{_LATENCY_MS} AS latency")
    unscored_count = "count_if(decision_status = 'approved' AND latency IS NULL)"
    slow_count = f"count_if(latency > {SLOW_FRAUD_CALL_MS})"
    daily = (
        lake.table("decisions")
        .join(latencies, "decision_id", "left")
        .groupBy(*exprs(f"{day_of('requested_at')} AS day"))
        .agg(
            *exprs(
                "count_if(decision_status = 'approved') AS approved",
                f"{unscored_count} AS approved_unscored",
                f"{unscored_count} = 0 AS covered",
                "count(latency) AS scored",
                f"{slow_count} AS slow",
                f"try_divide({slow_count}, count(latency)) AS slow_rate",
            )
        )
    )
    return daily.selectExpr(
        "*", f"(slow_rate > {literal(MAX_SLOW_CALL_RATE)}) IS TRUE AS slow_warning"
    )


def fraud_daily_percentiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each fraud provider's daily latency percentiles (ms) and p99 score."""
    daily = (
        FRAUD.conformed(
            Lake(spark, input_dir, output_dir), "provider_name", "score", *_CALL_TIMES
        )
        .groupBy(
            *exprs(
                f"{day_of('provider_request_ts')} AS day",
                "coalesce(provider_name, 'unknown') AS provider_name",
            )
        )
        .agg(
            *exprs(
                "count(*) AS calls",
                f"""approx_percentile({_LATENCY_MS}, array(0.5, 0.95, 0.99), {PERCENTILE_ACCURACY})
                    AS latency""",
                f"approx_percentile(score, 0.99, {PERCENTILE_ACCURACY}) AS score_p99",
            )
        )
    )
    return daily.selectExpr(
        "day",
        "provider_name",
        "calls",
        "latency[0] AS latency_p50",
        "latency[1] AS latency_p95",
        "latency[2] AS latency_p99",
        "score_p99",
    )


def aml_delivery_sla(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check daily that the screening vendor delivers 99.9% of its results within a minute.

    Results are deduplicated by event ID and reported screening time, keeping the first arrival so
    that ``resends`` do not inflate the delay. Results without a screening time cannot be evaluated
    and are counted separately as ``untimed``, by arrival date.
    """
    lake = Lake(spark, input_dir)
    results = (
        SCREENINGS.parse(lake, SCREENINGS.objects(lake))
        .filter("error IS NULL")
        .groupBy("aml_event_id", "stated_ts")
        .agg(*exprs("min(received_at) AS arrived_at", "count(*) - 1 AS resends"))
    )
    delay = elapsed("stated_ts", "arrived_at", timedelta(seconds=1))
    late_count = f"count_if({delay} > {SCREENING_DUE_SECONDS})"
    return results.groupBy(
        *exprs(f"{day_of('coalesce(stated_ts, arrived_at)')} AS day")
    ).agg(
        *exprs(
            "count(stated_ts) AS results",
            "count_if(stated_ts IS NULL) AS untimed",
            "sum(resends) AS resends",
            f"{late_count} AS late",
            f"max({delay}) AS longest_delay_seconds",
            f"{late_count} <= count(stated_ts) * {literal(MAX_LATE_SCREENING_RATE)} AS on_target",
        )
    )
