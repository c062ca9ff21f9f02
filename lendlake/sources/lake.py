"""Access to a job's input and output directories."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lendlake.session import WEBHOOK_SECRET_SETTING, apply_required_settings, get_secret
from lendlake.sources.catalogue import Catalogue
from lendlake.sources.folders import Folder, new_scratch_path
from lendlake.sources.runs import RunLog
from lendlake.sources.schemas import INPUT_SCHEMAS
from lendlake.sources.store import StoredTable, TableSpec


class Lake:
    """Read-only input tables at ``<input_dir>/<name>.parquet`` and an output directory.

    Jobs that share an output directory reuse each other's stored tables and can resume after an
    interruption. Without one, a job starts in a new, empty directory in ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        apply_required_settings(spark)
        self.spark = spark
        self.input_dir = str(input_dir).rstrip("/")
        self.output_dir = str(output_dir or new_scratch_path(spark)).rstrip("/")
        self.conformed_feeds: dict[str, DataFrame] = {}
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Read an input table. Its files are listed once, so the job sees a consistent snapshot."""
        if name not in self._tables:
            reader = self.spark.read.schema(INPUT_SCHEMAS[name])
            self._tables.setdefault(
                name, reader.parquet(f"{self.input_dir}/{name}.parquet")
            )
        return self._tables[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a file stream, oldest files first."""
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if Folder(self.spark, self.input_dir).is_folder(f"{name}.parquet"):
            return reader.parquet(f"{self.input_dir}/{name}.parquet")
        # The streaming file source accepts a single file only if its path is a glob pattern.
        return reader.parquet(f"{self.input_dir}/{{{name}}}.parquet")

    def stored(self, spec: TableSpec) -> StoredTable:
        return StoredTable(self.spark, self.output_dir, spec)

    def extended(self, name: str, additions_spec: TableSpec) -> DataFrame:
        """Union an input table with the rows of a stored table whose keys are not in the input."""
        input_df = self.table(name)
        stored_table = self.stored(additions_spec)
        if not stored_table.exists():
            return input_df
        added_df = stored_table.read().join(
            input_df, list(additions_spec.key), "left_anti"
        )
        return input_df.unionByName(added_df.selectExpr(*input_df.columns))

    def folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.output_dir}/{name}")

    @cached_property
    def catalogue(self) -> Catalogue:
        size_bytes = Folder(self.spark, self.input_dir).size(
            "reference_entries.parquet"
        )
        return Catalogue(self.table("reference_entries"), size_bytes)

    @cached_property
    def raw_state(self) -> str:
        """A fingerprint of the paths, sizes and modification times of this job's bronze files."""
        metadata_cols = (
            f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
        )
        files_df = self.table("bronze_objects").select(*metadata_cols).distinct()
        return "{}-{}".format(
            *files_df.selectExpr("count(*)", "hex(bit_xor(xxhash64(*)))").first()
        )

    @cached_property
    def runs(self) -> RunLog:
        return RunLog(self.spark, f"{self.output_dir}/audit/runs")

    @property
    def webhook_secret(self) -> str:
        return get_secret(self.spark, WEBHOOK_SECRET_SETTING)
