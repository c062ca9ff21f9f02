"""Export a daily CSV snapshot of the live profile table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lendlake.defaults import TODAY
from lendlake.functions.sql import literal
from lendlake.plans.ingest.profiles import ATTRIBUTES
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec

EXPORT_FOLDER = "exports/internal_profile"
EXPORTED_FILES = TableSpec("audit/exported_profile_files")

# Multiline CSV files are not splittable and are read by a single task, so cap their size.
MAX_PROFILES_PER_FILE = 250_000

# Use RFC 4180 quoting and avoid Spark's default whitespace trimming and timestamp precision loss.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "quoteAll": True,
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def profile_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    snapshot_date: date = TODAY,
) -> DataFrame:
    """Export the live profiles as a daily CSV snapshot, then read it back and return it.

    Snapshots are immutable and published atomically: rerunning for the same date returns the
    existing snapshot. Each file's size, hash and row count are recorded.
    """
    lake = Lake(spark, input_dir, output_dir)
    return export_profiles(lake, lake.table("source_profiles"), snapshot_date)


def export_profiles(
    lake: Lake, live_profiles: DataFrame, snapshot_date: date
) -> DataFrame:
    """Export a CSV snapshot of profiles from any source, such as ``spark.read.jdbc``."""
    spark = lake.spark
    profiles = live_profiles.selectExpr(
        *(
            column if column == "dob" else f"nullif({column}, '') AS {column}"
            for column in ("internal_uuid", *ATTRIBUTES)
        ),
        "coalesce(updated_at, created_at) AS effective_ts",
    )
    exports = lake.folder(EXPORT_FOLDER)
    partition_dir = f"snapshot_date={snapshot_date}"
    snapshot_date_expr = f"{literal(snapshot_date)} AS snapshot_date"

    with lake.runs.record("profile_extract", scope=str(snapshot_date)) as run:
        if not exports.exists(partition_dir):
            staging_dir = f"_draft-{run.run_id}"
            writer = profiles.write.options(
                maxRecordsPerFile=MAX_PROFILES_PER_FILE, **CSV_OPTIONS
            )
            writer.csv(f"{exports.path}/{staging_dir}")
            exports.publish(staging_dir, partition_dir)

        path = f"{exports.path}/{partition_dir}"
        reader = spark.read.schema(profiles.schema).options(
            mode="FAILFAST", **CSV_OPTIONS
        )
        exported = reader.csv(path)
        row_counts = exported.groupBy(expr("_metadata.file_name AS file_name")).count()
        files = (
            spark.read.format("binaryFile")
            .load(path)
            .selectExpr(
                "_metadata.file_name",
                "length AS byte_count",
                "sha2(content, 256) AS sha256_hex",
            )
        )
        manifest = files.join(row_counts, "file_name", "left").selectExpr(
            "* EXCEPT (count)",
            "coalesce(count, 0) AS row_count",
            snapshot_date_expr,
            f"{literal(run.run_id)} AS run_id",
        )
        lake.stored(EXPORTED_FILES).append(manifest, batch=partition_dir)
    return exported.selectExpr("*", snapshot_date_expr)
