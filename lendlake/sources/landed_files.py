"""Read raw files from a landing directory as ``bronze_objects`` rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlake.functions.sql import literal
from lendlake.sources.folders import Folder, create_small_df
from lendlake.sources.schemas import INPUT_SCHEMAS

# Hive-style directory names in which producers encode a file's external id.
_EXTERNAL_ID_FOLDER_PATTERN = (
    r".*/(?:batch_id|decision_id|event_id|snapshot_date)=([^/]+)/"
)
_FILE_STEM_PATTERN = r"([^/]+)\.[^./]+$"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def normalize_file_uri(uri_expr: str) -> str:
    """Return SQL that converts a file URI to the path format of Spark's ``binaryFile`` source."""
    return f"replace(url_decode(replace({uri_expr}, '+', '%2B')), ':///', ':/')"


@dataclass(frozen=True)
class DropFolder:
    """Reads each file under ``path`` matching ``pattern`` as one raw object with its ``length``.

    ``source`` is a SQL expression that may reference the file's ``path``. The external id comes
    from a directory such as ``decision_id=D1``, falling back to the file stem. The body is null
    for files larger than ``max_body_bytes``.
    """

    spark: SparkSession
    path: str
    pattern: str
    source: str
    provider_name: str | None = None
    max_body_bytes: int = 2**31 - 1

    def scan(self) -> DataFrame:
        """Read all files. An overwritten file gets a new object id, making it a new version."""
        files_df = self._load(self.spark.read)
        return self._objects(
            self._bounded(files_df).unionByName(self._empty_files(files_df))
        )

    def stream(self, files_per_batch: int) -> DataFrame:
        """Stream each path once, oldest first. Empty files are omitted; see ``skipped``."""
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        options = {"maxFileAge": "36500d", "maxFilesPerTrigger": files_per_batch}
        return self._objects(
            self._bounded(self._load(self.spark.readStream.options(**options)))
        )

    def skipped(
        self, checkpoint_dir: str, batch_id: int, batch_df: DataFrame
    ) -> DataFrame:
        """Return a micro-batch's empty files: those in the source log that produced no row."""
        reader = self.spark.read.schema("path string, timestamp bigint, batchId bigint")
        source_log_df = reader.json(
            f"{checkpoint_dir}/sources/0/{{{batch_id},{batch_id}.compact}}"
        )
        listed_df = source_log_df.filter(f"batchId = {batch_id}").selectExpr(
            f"{normalize_file_uri('path')} AS path", "timestamp AS millis"
        )
        skipped_df = listed_df.join(
            batch_df.selectExpr("object_key AS path"), "path", "left_anti"
        )
        return self._objects(_to_empty_file_rows(skipped_df))

    def _load(self, reader) -> DataFrame:
        options = {"recursiveFileLookup": True, "pathGlobFilter": self.pattern}
        return reader.load(str(self.path), "binaryFile", _BINARY_FILE_SCHEMA, **options)

    def _bounded(self, files_df: DataFrame) -> DataFrame:
        """Null out oversized files' content. Filter pushdown on ``length`` avoids opening them."""
        large_files_df = files_df.filter(f"length > {self.max_body_bytes}").drop(
            "content"
        )
        small_files_df = files_df.filter(f"length <= {self.max_body_bytes}")
        return small_files_df.unionByName(large_files_df, allowMissingColumns=True)

    def _empty_files(self, files_df: DataFrame) -> DataFrame:
        """Return empty files, which Spark lists but skips. Only these are collected to Python."""
        jvm, empty_files = self.spark._jvm, []
        uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            files_df._jdf.inputFiles()
        )
        string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
        uris_jdf = self.spark._jsparkSession.createDataset(uris, string_encoder).toDF()
        paths_df = DataFrame(uris_jdf, self.spark).selectExpr(
            f"{normalize_file_uri('value')} AS path"
        )
        for (path,) in paths_df.join(
            files_df.select("path"), "path", "left_anti"
        ).toLocalIterator():
            parent, _, name = path.rpartition("/")
            if not (folder := Folder(self.spark, parent)).size(name):
                empty_files.append(
                    {"path": path, "millis": folder.modified_millis(name)}
                )
        return _to_empty_file_rows(
            create_small_df(self.spark, empty_files, "path string, millis bigint")
        )

    def _objects(self, files_df: DataFrame) -> DataFrame:
        return files_df.selectExpr(
            "xxhash64(path, modificationTime, length) AS object_id",
            f"{self.source} AS source",
            "path AS object_key",
            f"""coalesce(nullif(regexp_extract(path, {literal(_EXTERNAL_ID_FOLDER_PATTERN)}), ''),
                         regexp_extract(path, {literal(_FILE_STEM_PATTERN)})) AS external_id""",
            "modificationTime AS received_at",
            f"string({literal(self.provider_name)}) AS provider_name",
            "string(content) AS body",
            "length",
        ).to(StructType.fromDDL(f"{INPUT_SCHEMAS['bronze_objects']}, length bigint"))


def _to_empty_file_rows(paths_df: DataFrame) -> DataFrame:
    return paths_df.selectExpr(
        "path",
        "timestamp_millis(millis) AS modificationTime",
        "0L AS length",
        "X'' AS content",
    )
