"""Reconciliation between adjacent data layers. Each side is aggregated to counts or hashes first.

Every job covers all data, or only the UTC days from ``since`` to ``until``.
"""

from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.documents import members_at, number_at, with_json_object
from lendlake.functions.sql import exprs, literal, literals
from lendlake.functions.times import DateRange, day_of
from lendlake.operators.fingerprints import ordered_digest, unordered_checksums
from lendlake.operators.joins import prefilter
from lendlake.plans.decisions.evidence import all_snapshots
from lendlake.plans.ingest.bureau import BUREAU
from lendlake.plans.ingest.fraud import FRAUD
from lendlake.plans.ingest.profiles import PROFILES
from lendlake.plans.ingest.screenings import SCREENINGS
from lendlake.sources.findings import RECONCILIATION_LOG, log_findings
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake

# Rows may be in flight between bronze and silver. All other comparisons require an exact match.
BRONZE_SILVER_TOLERANCE = Decimal("0.01")

# The timestamp column that determines a silver row's arrival date, per feed.
_ARRIVAL_COLUMNS = (
    (BUREAU, "received_at"),
    (FRAUD, "provider_request_ts"),
    (SCREENINGS, "created_at"),
    (PROFILES, "received_at"),
)

_SIDE_AND_DAY = ("live", "day")
CHECKSUM_COLUMNS = ("decision_id", "decision_status")
COPIED_COLUMNS = (
    *CHECKSUM_COLUMNS,
    "product_type",
    "requested_amount",
    "requested_at",
    "customer_key",
)


def find_unmatched_objects(lake: Lake, days: DateRange = DateRange()) -> DataFrame:
    """Return object keys seen in the date range that are only in bronze or only in the audit log."""
    bronze = lake.table("bronze_objects").selectExpr(
        "object_key", "received_at", "true AS stored"
    )
    records = bronze.union(
        lake.table("ingestion_runs").selectExpr("inline(objects)", "false")
    )
    if days.bounded:
        # The matching record may be outside the date range, so recheck candidates against all data.
        candidates = materialize(
            _find_unmatched_keys(records.filter(days.hold("received_at")))
        )
        records = prefilter(records, candidates, "object_key").join(
            candidates, "object_key", "semi"
        )
    return _find_unmatched_keys(records)


def _find_unmatched_keys(records: DataFrame) -> DataFrame:
    keys = records.groupBy("object_key").agg(
        *exprs(
            """CASE WHEN bool_and(stored) THEN 'not_audited'
                    WHEN NOT bool_or(stored) THEN 'object_missing' END AS problem""",
            "count(*) AS occurrences",
            "min(received_at) AS first_seen",
        )
    )
    return keys.filter("problem IS NOT NULL")


def bronze_audit_parity(
    spark: SparkSession,
    input_dir: str,
    *,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Find bronze objects missing from the audit log, and audited objects missing from bronze."""
    return find_unmatched_objects(Lake(spark, input_dir), DateRange(since, until))


def compare_bronze_silver(
    lake: Lake,
    run_id: str | None,
    days: DateRange,
    tolerance: Decimal = BRONZE_SILVER_TOLERANCE,
) -> DataFrame:
    """Log and return the audited object count and silver row count per feed and day."""
    audited = (
        lake.table("ingestion_runs")
        .filter(f"source IN ({literals(feed.name for feed, _ in _ARRIVAL_COLUMNS)})")
        .selectExpr("source AS feed", "inline(objects)")
        .filter(days.hold("created_at"))
        .selectExpr("feed", f"{day_of('created_at')} AS day", "object_key")
        .distinct()
        .selectExpr("feed", "day", "true AS audited")
    )
    silver_dfs = (
        feed.as_loaded(lake, arrival_column)
        .filter(days.hold(arrival_column))
        .selectExpr(literal(feed.name), day_of(arrival_column), "false")
        for feed, arrival_column in _ARRIVAL_COLUMNS
    )
    counts = (
        reduce(DataFrame.union, silver_dfs, audited)
        .groupBy("feed", "day")
        .agg(
            *exprs(
                "count_if(audited) AS left_count",
                "count_if(NOT audited) AS right_count",
            )
        )
    )
    discrepancy = "abs(left_count - right_count)"
    threshold = f"left_count * {literal(tolerance)}"
    comparison = counts.selectExpr(
        "*",
        f"{discrepancy} AS discrepancy",
        f"double({threshold}) AS allowed",
        f"{discrepancy} <= {threshold} AS passed",
    )
    return _log_counts(
        lake, run_id, "bronze_silver", comparison, tolerance, subject="feed"
    )


def bronze_silver_row_parity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tolerance: Decimal = BRONZE_SILVER_TOLERANCE,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Compare audited bronze object counts with silver row counts, per feed and day."""
    lake = Lake(spark, input_dir, output_dir)
    return compare_bronze_silver(lake, None, DateRange(since, until), tolerance)


def compare_silver_gold(lake: Lake, run_id: str | None, days: DateRange) -> DataFrame:
    """Log and return daily counts of fraud scores with no matching value in any snapshot."""
    scores = FRAUD.conformed(
        lake, "decision_id", "score", "provider_request_ts"
    ).selectExpr(
        "decision_id",
        "score",
        f"{day_of('provider_request_ts')} AS day",
        "false AS cited",
    )
    snapshots = all_snapshots(lake)
    if days.bounded:
        scores = materialize(scores.filter(days.include("day")))
        snapshots = prefilter(snapshots, scores, "decision_id")
    snapshot_scores = (
        with_json_object(snapshots, "inputs", "doc")
        .filter(f"{members_at('doc', '$.fraud')} IS NOT NULL")
        .selectExpr("decision_id", number_at("doc", "$.fraud.score"), "NULL", "true")
    )
    # Union and aggregate to avoid join fan-out, since a decision can have multiple snapshots.
    decisions = (
        scores.union(snapshot_scores)
        .groupBy("decision_id", "score")
        .agg(*exprs("max(day) AS day", "bool_or(cited) AS cited"))
        .groupBy("decision_id")
        .agg(
            *exprs(
                "max(day) AS day",
                "bool_or(cited) AS cited",
                "bool_or(cited AND day IS NOT NULL) AS same_score",
            )
        )
    )
    comparison = (
        decisions.filter("day IS NOT NULL")
        .groupBy("day")
        .agg(
            *exprs(
                "count(*) AS silver_rows",
                "count_if(NOT cited) AS missing_in_gold",
                "count_if(cited AND NOT same_score) AS score_differs",
                "bool_and(same_score) AS passed",
            )
        )
    )
    return _log_counts(
        lake,
        run_id,
        "silver_gold",
        comparison,
        left_metric="silver_rows",
        right_metric="silver_rows - missing_in_gold - score_differs",
        discrepancy="missing_in_gold + score_differs",
    )


def silver_gold_parity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Check that every silver fraud score appears in a decision snapshot with the same value."""
    return compare_silver_gold(
        Lake(spark, input_dir, output_dir), None, DateRange(since, until)
    )


def _union_source_and_copy(lake: Lake, days: DateRange) -> DataFrame:
    day_expr = f"{day_of('requested_at')} AS day"
    source = lake.table("decisions").selectExpr(
        "true AS live", day_expr, *COPIED_COLUMNS
    )
    combined = source.union(
        lake.table("warehouse_decisions").selectExpr("false", day_expr, *COPIED_COLUMNS)
    )
    return combined.filter(days.hold("requested_at"))


def _compare_checksums(
    lake: Lake, run_id: str | None, checksums: DataFrame
) -> DataFrame:
    daily_metrics = checksums.groupBy("day").agg(
        *exprs(
            "sum(IF(live, row_count, 0)) AS left_count",
            "sum(IF(live, 0, row_count)) AS right_count",
            "max(checksum) FILTER (WHERE live) AS left_fingerprint",
            "max(checksum) FILTER (WHERE NOT live) AS right_fingerprint",
        )
    )
    comparison = daily_metrics.selectExpr(
        "*",
        "abs(left_count - right_count) AS discrepancy",
        "left_count = right_count AND left_fingerprint <=> right_fingerprint AS passed",
    )
    return _log_counts(lake, run_id, "warehouse", comparison)


def compare_warehouse(lake: Lake, run_id: str, days: DateRange) -> DataFrame:
    """Log and return whether source and warehouse decision IDs and statuses match, per day."""
    checksums = unordered_checksums(
        _union_source_and_copy(lake, days), _SIDE_AND_DAY, CHECKSUM_COLUMNS
    )
    return _compare_checksums(lake, run_id, checksums)


def warehouse_fingerprint_parity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Compare decisions with their warehouse copy per day, by count and MD5 of IDs and statuses.

    The warehouse can compute the same fingerprint natively with an ordered aggregate.
    """
    lake = Lake(spark, input_dir, output_dir)
    days = DateRange(since, until)
    hash_input = "concat(decision_id, '|', decision_status)"
    checksums = ordered_digest(
        _union_source_and_copy(lake, days), _SIDE_AND_DAY, CHECKSUM_COLUMNS, hash_input
    )
    return _compare_checksums(lake, None, checksums)


def warehouse_checksum_parity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Compare decisions with their warehouse copy per day, over every copied column.

    The checksum does not depend on row order, so neither side is sorted or shuffled.
    """
    lake = Lake(spark, input_dir, output_dir)
    days = DateRange(since, until)
    checksums = unordered_checksums(
        _union_source_and_copy(lake, days), _SIDE_AND_DAY, COPIED_COLUMNS
    )
    return _compare_checksums(lake, None, checksums)


def _log_counts(
    lake: Lake,
    run_id: str | None,
    check_name: str,
    comparison: DataFrame,
    tolerance: Decimal = Decimal(0),
    **overrides: str,
) -> DataFrame:
    defaults = {
        "check_name": literal(check_name),
        "day": "day",
        "left_metric": "left_count",
        "right_metric": "right_count",
        "discrepancy": "discrepancy",
        "tolerance": literal(tolerance),
        "passed": "passed",
    }
    log_table = lake.stored(RECONCILIATION_LOG)
    return log_findings(
        log_table, comparison, run_id, once_as=check_name, **defaults | overrides
    )
