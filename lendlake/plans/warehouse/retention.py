"""Data retention: moves expired decisions from the live table to an archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.defaults import TODAY
from lendlake.functions.sql import exprs, literal
from lendlake.functions.times import day_of, month_of
from lendlake.operators.fingerprints import unordered_checksums
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec

RETENTION_MONTHS = 84

LIVE_DECISIONS = TableSpec(
    "gold/live_decisions", key=("decision_id",), partition_by=("month",)
)
ARCHIVE = TableSpec("archive/decisions", key=("decision_id",), partition_by=("month",))


class ArchiveMismatch(RuntimeError):
    """Raised when the rows read back from the archive do not match the live table."""


def verify_archived_months(expired: DataFrame, archived: DataFrame) -> list[str]:
    """Verify by count and checksum that ``expired`` rows are archived, and return their months."""
    matched = archived.join(expired, "decision_id", "left_semi")
    combined = expired.selectExpr("*", "true AS live").unionByName(
        matched.selectExpr("*", "false AS live")
    )
    results = (
        unordered_checksums(combined, ["month", "live"], expired.columns)
        .groupBy("month")
        .agg(*exprs("count(*) = 2 AND min(checksum) = max(checksum) AS same"))
        .collect()
    )
    if mismatches := sorted(row.month for row in results if not row.same):
        raise ArchiveMismatch(
            f"the archive differs from the live copy in {', '.join(mismatches)}"
        )
    return [row.month for row in results]


def decision_retention_archive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    today: date = TODAY,
    retention_months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Archive expired month partitions, verify them, then drop them from the live table.

    The job works on its own copy of the decisions. Dropping a partition does not rewrite others.
    """
    lake = Lake(spark, input_dir, output_dir)
    live = lake.stored(LIVE_DECISIONS)
    archive = lake.stored(ARCHIVE)
    decisions = lake.table("decisions").selectExpr(
        "*", f"{month_of(day_of('requested_at'))} AS month"
    )
    live.insert_absent(archive.absent(decisions))

    cutoff_month = month_of(
        f"add_months({literal(today)}, -{literal(retention_months)})"
    )
    expired = live.read().filter(f"month < {cutoff_month}")
    archive.insert_absent(expired)
    if verified_months := verify_archived_months(expired, archive.read()):
        live.drop_partitions(verified_months)

    totals = decisions.groupBy("month").agg(
        *exprs(
            "count(*) AS row_count",
            "sum(coalesce(requested_amount, 0)) AS amount_total",
        )
    )
    archive_checksums = unordered_checksums(
        archive.read(), ["month"], decisions.columns
    )
    return (
        totals.join(
            archive_checksums.withColumnRenamed("row_count", "archived"),
            "month",
            "left",
        )
        .join(live.read().groupBy("month").count(), "month", "left")
        .selectExpr(
            "month",
            f"IF(month < {cutoff_month}, 'archive', 'keep') AS action",
            "row_count",
            "amount_total",
            "coalesce(archived, 0) AS archived_rows",
            "coalesce(count, 0) AS live_rows",
            "checksum AS archive_sha256",
        )
    )
