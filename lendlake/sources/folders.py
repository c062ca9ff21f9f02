"""Manage small control files and scratch tables on any Hadoop-compatible file system."""

import json
import tempfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.sql import literal

# Paths of the scratch tables that this process has written and not yet deleted.
_scratch_tables: set[str] = set()


class Folder:
    """A directory accessed through the Hadoop FileSystem API: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def is_folder(self, name: str) -> bool:
        return self._fs.isDirectory(self._child(name))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def modified_millis(self, name: str) -> int:
        return self._fs.getFileStatus(self._child(name)).getModificationTime()

    def subfolders(self, name: str = "") -> list[str]:
        entries = self._fs.listStatus(self._child(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def remove(self, name: str) -> None:
        """Recursively delete a direct child. Use only on paths the caller has just created."""
        if not name or "/" in name or name.startswith("."):
            raise ValueError(f"{name!r} is not the name of a child")
        self._fs.delete(self._child(name), True)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a completed file or directory to its final name, which must not already exist."""
        if self.exists(name) or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another run")


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendlake-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/lendlake-{sc.applicationId}/{uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _scratch_tables.add(path)
    materialized_df._scratch_path = path
    return materialized_df


def drop_scratch_tables(*dfs: DataFrame) -> None:
    """Delete the scratch tables backing ``materialize`` results, which must not be read again."""
    for df in dfs:
        _remove_scratch(df.sparkSession, vars(df).pop("_scratch_path"))


def _remove_scratch(spark: SparkSession, path: str) -> None:
    _scratch_tables.discard(path)
    parent, _, name = path.rpartition("/")
    Folder(spark, parent).remove(name)


@contextmanager
def reclaiming_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this process created during the block.

    A job's result may depend on them, so it must be consumed or saved inside the block.
    """
    existing_paths = set(_scratch_tables)
    try:
        yield
    finally:
        for path in _scratch_tables - existing_paths:
            _remove_scratch(spark, path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame of config or per-rule results without Python workers."""
    rows_json = json.dumps(list(rows), default=lambda value: value.isoformat())
    schema = literal(f"array<struct<{schema_ddl}>>")
    return spark.sql(f"SELECT inline(from_json({literal(rows_json)}, {schema}))")
