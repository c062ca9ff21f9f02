"""Warehouse load for decisions: export by month with a manifest, load into staging, then merge."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lendlake.defaults import AS_OF
from lendlake.functions.sql import exprs, literal
from lendlake.functions.times import DateRange, day_of, month_of
from lendlake.operators.joins import prefilter
from lendlake.sources.lake import Lake
from lendlake.sources.store import StoredTable, TableSpec, repartition_for_write

MONTH_COLUMN = "requested_month"
EXPORT_MANIFESTS = TableSpec("exports/decision_manifests")
STAGING = TableSpec("warehouse/staging")
WAREHOUSE = TableSpec("warehouse/decisions", partition_by=(MONTH_COLUMN,))

_FILE_METADATA_COLUMNS = (
    "_metadata.file_path AS file",
    "_metadata.file_size AS byte_count",
)


class ManifestMismatch(RuntimeError):
    """Raised when the exported files do not match their manifest."""


def _add_month_column(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{month_of(day_of('requested_at'))} AS {MONTH_COLUMN}")


def _build_manifest(df: DataFrame) -> DataFrame:
    return df.groupBy(MONTH_COLUMN, "file", "byte_count").agg(
        *exprs("count(*) AS row_count")
    )


def export_by_month(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet files partitioned by month to a new directory and return their manifest."""
    repartition_for_write(df, [MONTH_COLUMN]).write.parquet(
        path, partitionBy=MONTH_COLUMN
    )
    exported = df.sparkSession.read.schema(df.schema).parquet(path)
    return _build_manifest(exported.selectExpr(MONTH_COLUMN, *_FILE_METADATA_COLUMNS))


def stage_export(
    staging: StoredTable, path: str, schema: StructType, manifest: DataFrame
) -> DataFrame:
    """Load the manifest's files into staging, raising :class:`ManifestMismatch` if any differ."""
    # Unlisted files must not break the load. A corrupt listed file still fails the manifest check.
    exported = (
        staging.spark.read.schema(schema)
        .option("ignoreCorruptFiles", True)
        .parquet(path)
    )
    matched = exported.selectExpr("*", *_FILE_METADATA_COLUMNS).join(
        manifest, "file", "left_semi"
    )
    staged = staging.replace(matched)
    actual = _build_manifest(staged)
    entry_counts = (
        actual.union(manifest.select(*actual.columns)).groupBy(*actual.columns).count()
    )
    if mismatch := entry_counts.filter("count != 2").first():
        raise ManifestMismatch(f"{mismatch.file} does not match the manifest")
    return staged.selectExpr(*schema.fieldNames())


def warehouse_export_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    since: date | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Export decisions (all, or those requested from ``since``) and upsert them into the warehouse.

    The warehouse enforces no primary key, so every row with a staged ID is replaced, regardless of
    its month partition. Only affected partitions are overwritten, all in a single operation.
    """
    lake = Lake(spark, input_dir, output_dir)
    staging = lake.stored(STAGING)
    warehouse = lake.stored(WAREHOUSE)
    initial_state = lake.table("warehouse_decisions")
    decisions = lake.table("decisions").filter(DateRange(since).hold("requested_at"))
    timestamped = decisions.selectExpr("*", f"{literal(as_of)} AS loaded_at")
    export_df = _add_month_column(timestamped.selectExpr(*initial_state.columns))

    with lake.runs.record("warehouse_export") as run:
        path = lake.folder(f"exports/decisions/{run.run_id}").path
        entries = export_by_month(export_df, path).selectExpr(
            "*", f"{literal(run.run_id)} AS run_id"
        )
        manifest = lake.stored(EXPORT_MANIFESTS).append(entries)
        staged = stage_export(staging, path, export_df.schema, manifest)
        merged = _merge_into_warehouse(
            staged, warehouse, _add_month_column(initial_state)
        )
        staging.clear()
    return merged.drop("loaded_at")


def _merge_into_warehouse(
    staged: DataFrame, warehouse: StoredTable, initial_state: DataFrame
) -> DataFrame:
    """Upsert the staged rows and return the full table with the ``origin`` of each row."""

    def mark_unchanged(df: DataFrame) -> DataFrame:
        return df.selectExpr(*staged.columns, "'kept' AS origin")

    def upsert_into(target: DataFrame) -> DataFrame:
        unchanged = mark_unchanged(target.join(staged, "decision_id", "left_anti"))
        return staged.selectExpr("*", "'staged' AS origin").union(unchanged)

    if not warehouse.exists():
        return warehouse.replace(upsert_into(initial_state))
    existing = warehouse.read()
    matched = prefilter(existing, staged, "decision_id").join(
        staged, "decision_id", "left_semi"
    )
    affected_partitions = (
        staged.select(MONTH_COLUMN).union(matched.select(MONTH_COLUMN)).distinct()
    )
    months = [row[MONTH_COLUMN] for row in affected_partitions.collect()]
    is_affected = col(MONTH_COLUMN).isin(months)
    rewritten = warehouse.replace_partitions(
        upsert_into(existing.filter(is_affected)), months
    )
    return rewritten.unionByName(mark_unchanged(existing.filter(~is_affected)))
