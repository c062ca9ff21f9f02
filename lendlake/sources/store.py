"""Parquet tables with atomic commits.

Each write goes to a new folder and becomes visible once a versioned commit file lists that folder,
so an interrupted job leaves either the old state or the new one. Files from earlier runs are never
modified or deleted. Only one application may write to a table at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from functools import partial
from hashlib import sha256
from itertools import groupby
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from lendlake.operators.joins import MAX_BROADCAST_HASHES
from lendlake.operators.picks import MergeRule, latest_per_key
from lendlake.sources.folders import Folder, create_small_df

# Compact above this many writes, or once later writes add up to the size of a large one.
MAX_FOLDERS = 16
LARGE_BYTES = 256 << 20

# Target uncompressed bytes per task in a partitioned write, since each task sorts its rows.
WRITE_TASK_BYTES = 64 << 20
SMALL_WRITE_TASKS = 8
# Estimated overhead of creating a file, expressed as bytes written.
_FILE_BYTES = 1 << 20
_FIELD_BYTES = 8

_NAMED_BATCH_SUFFIX = "-named"
_COMMIT_LOCK = Lock()


@dataclass(frozen=True)
class TableSpec:
    """The name, primary key and partitioning of a stored table.

    ``merge`` defines how rows with the same key combine on upsert; the default is last write wins.
    ``columns`` enforces the schema of a log shared by several jobs; missing columns become null.
    """

    name: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    merge: MergeRule | None = None
    columns: str | None = None


@dataclass
class _Commit:
    version: int = 0
    schema: str = ""
    folders: list[str] = field(default_factory=list)
    upserted: bool = False
    # Batch ID and folder of this commit's write. The next commit persists them as a marker file.
    batches: list[tuple[str, str]] = field(default_factory=list)


class _CompactionConflict(Exception):
    """Raised when another thread has already compacted the same writes."""


def _batch_marker_name(batch: str) -> str:
    return sha256(batch.encode()).hexdigest()


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition rows so that a partitioned write produces few files per partition.

    Partition sizes are estimated and their cumulative byte range is divided evenly among tasks, so
    a partition with many rows or wide rows is split. Row counts and compressed sizes are poor
    indicators of this skew.
    """
    hashable_cols = [
        _to_hashable_column(F.col(name), dtype) for name, dtype in df.dtypes
    ]
    lengths = (
        coalesce(octet_length(col), lit(0))
        for col, is_varlen in hashable_cols
        if is_varlen
    )
    row_bytes = sum(lengths, lit(_FIELD_BYTES * len(hashable_cols)).cast("bigint"))
    partition_hash = xxhash64(*partition_by)
    byte_ranges, total_bytes = [], 0
    for key, length in sorted(
        df.groupBy(partition_hash).agg(F.sum(row_bytes)).collect()
    ):
        byte_ranges.append(
            {"_partition": key, "_start": total_bytes, "_length": length}
        )
        total_bytes += length + _FILE_BYTES
    num_tasks = max(total_bytes // WRITE_TASK_BYTES + 1, SMALL_WRITE_TASKS)
    ranges_df = create_small_df(
        df.sparkSession, byte_ranges, "_partition long, _start long, _length long"
    )
    joined_df = df.join(
        broadcast(ranges_df), partition_hash == F.col("_partition"), "left"
    )
    offset = F.col("_start") + pmod(
        xxhash64(*(col for col, _ in hashable_cols)), "_length"
    )
    task_id = coalesce((offset / (total_bytes // num_tasks + 1)).cast("int"), lit(0))
    return joined_df.repartitionById(num_tasks, task_id).drop(*ranges_df.columns)


def _to_hashable_column(column: Column, dtype: str) -> tuple[Column, bool]:
    """Return a hashable form of the column and whether its type is variable-length."""
    if dtype.startswith(("array", "map", "struct", "variant")):
        return column.cast("string"), True
    return column, dtype.startswith(("string", "binary"))


class StoredTable:
    """A versioned Parquet table under an output folder.

    Every write reads back and returns the rows it stored. Writes with a ``batch`` ID are
    idempotent: a retry stores nothing and returns the rows of the original write.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._data = Folder(spark, f"{root}/{spec.name}/data")
        self._commits = Folder(spark, f"{root}/{spec.name}/commits")
        self._batches = Folder(spark, f"{root}/{spec.name}/batches")
        self._own_writes: list[str] = []

    def exists(self) -> bool:
        return self._has_version(1)

    def version(self) -> int:
        """Return the commit count, using binary search because listings grow without bound."""
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda v: not self._has_version(v)
        )

    def read(self) -> DataFrame:
        commit = self._latest()
        if not commit.version:
            raise FileNotFoundError(f"{self.spec.name} has not been written")
        return self._rows(commit.schema, commit.folders, commit.upserted)

    def batch(self, batch: str) -> DataFrame | None:
        """Return the rows written for a batch ID, or None if it has not been committed."""
        commit = self._latest()
        folder = dict(commit.batches).get(batch)
        if folder is None and self._batches.exists(marker := _batch_marker_name(batch)):
            folder = self._batches.read_text(marker)
        return None if folder is None else self._rows(commit.schema, [folder])

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        if not self.exists():
            return df
        key_cols = list(self.spec.key)
        return df.join(self.read().select(*key_cols), key_cols, "left_anti").select(
            *df.columns
        )

    def append(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        written_df = self._write(df, batch=batch)
        self.compact()
        return written_df

    def insert_absent(self, df: DataFrame) -> DataFrame:
        """Append the rows whose key is not in the table. ``df`` must be unique by key."""
        return self.append(self.absent(df))

    def upsert(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Upsert ``df``, which must be unique by key. Cost scales with the input, not the table."""
        written_df = self._write(df, batch=batch, upsert=True)
        self.compact()
        return written_df

    def replace(self, df: DataFrame) -> DataFrame:
        return self._write(df, keeping=lambda _: [])

    def replace_partitions(self, df: DataFrame, values: Collection[str]) -> DataFrame:
        """Atomically overwrite the given partitions without rewriting any others."""
        return self._write(df, keeping=partial(self._outside_partitions, values))

    def clear(self) -> None:
        """Truncate the table and delete only the files written by this instance."""
        self._commit(lambda commit: commit.folders.clear())
        while self._own_writes:
            self._data.remove(self._own_writes.pop())

    def compact(self) -> None:
        """If a threshold is exceeded, compact a write with all later ones once they reach its size.

        A row is therefore rewritten only when the data it is compacted with doubles in size.
        """
        commit = self._latest()
        writes = [
            list(parts)
            for _, parts in groupby(commit.folders, lambda f: f.split("/")[0])
        ]
        if len(writes) < 2:
            return
        sizes = [sum(map(self._data.size, parts)) for parts in writes]
        for start, size in enumerate(sizes[:-1]):
            if size <= sum(sizes[start + 1 :]) and (
                len(sizes) > MAX_FOLDERS or size > LARGE_BYTES
            ):
                self._fold(
                    commit, [folder for parts in writes[start:] for folder in parts]
                )
                return

    def _fold(self, commit: _Commit, folders: list[str]) -> None:
        def exclude_compacted(current_folders: list[str]) -> list[str]:
            if not set(folders) <= set(current_folders):
                raise _CompactionConflict
            return [folder for folder in current_folders if folder not in folders]

        df = self._rows(commit.schema, folders, commit.upserted)
        with suppress(_CompactionConflict):
            self._write(
                df if self.spec.partition_by else df.hint("rebalance"),
                keeping=exclude_compacted,
            )

    def drop_partitions(self, values: Collection[str]) -> None:
        """Drop the partitions whose first partition column has one of the given values."""

        def drop(commit: _Commit) -> None:
            commit.folders = self._outside_partitions(values, commit.folders)

        self._commit(drop)

    def _outside_partitions(
        self, values: Collection[str], folders: list[str]
    ) -> list[str]:
        def list_partitions(folder: str) -> list[str]:
            if "/" in folder:
                return [folder]
            return [f"{folder}/{name}" for name in self._data.subfolders(folder)]

        excluded = {f"{self.spec.partition_by[0]}={value}" for value in values}
        partition_paths = (
            path for folder in folders for path in list_partitions(folder)
        )
        return [path for path in partition_paths if path.split("/")[1] not in excluded]

    def unused_folders(self) -> list[str]:
        """Return unreferenced paths, which are safe to delete while no job is using the table.

        Writes with a batch ID are excluded, because a retry must still return their rows.
        """
        active = set(self._latest().folders)
        partially_active = {folder.split("/")[0] for folder in active if "/" in folder}
        candidates = []
        for folder in self._data.subfolders():
            if folder in partially_active:
                candidates += [
                    f"{folder}/{name}" for name in self._data.subfolders(folder)
                ]
            elif not folder.endswith(_NAMED_BATCH_SUFFIX):
                candidates.append(folder)
        return [
            f"{self._data.path}/{folder}"
            for folder in candidates
            if folder not in active
        ]

    def live_sql(self) -> str:
        """Return SQL that resolves the latest commit and selects its rows with ``write_id``."""
        return f"""
            SELECT * FROM parquet.`{self._data.path}`
            WHERE concat('write_id=', write_id) IN (
                SELECT explode(max_by(folders, version)) FROM json.`{self._commits.path}`)"""

    def _has_version(self, version: int) -> bool:
        return self._commits.exists(f"{version:010}.json")

    def _latest(self) -> _Commit:
        version = self.version()
        if not version:
            return _Commit()
        return _Commit(**json.loads(self._commits.read_text(f"{version:010}.json")))

    def _commit(self, update_fn: Callable[[_Commit], None]) -> None:
        with _COMMIT_LOCK:
            commit = self._latest()
            while commit.batches:
                batch, folder = commit.batches.pop()
                if not self._batches.exists(marker := _batch_marker_name(batch)):
                    self._batches.create_text(marker, folder)
            update_fn(commit)
            commit.version += 1
            self._commits.create_text(
                f"{commit.version:010}.json", json.dumps(asdict(commit))
            )

    def _rows(
        self, schema_json: str, folders: list[str], upserted: bool = False
    ) -> DataFrame:
        schema = StructType.fromJson(json.loads(schema_json))
        if not folders:
            return self.spark.createDataFrame([], schema)
        column_names = schema.fieldNames()
        reader = self.spark.read.schema(schema.add("write_id", "string"))
        reader = reader.option("basePath", self._data.path)
        oldest_path, *newer_paths = (
            f"{self._data.path}/{folder}" for folder in folders
        )
        if not (upserted and newer_paths):
            return reader.parquet(oldest_path, *newer_paths).selectExpr(*column_names)
        merged_df = self._merged(
            reader.parquet(oldest_path), reader.parquet(*newer_paths)
        )
        return merged_df.selectExpr(
            *(name for name in column_names if name in merged_df.columns)
        )

    def _merged(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge to one row per key. For small updates, unaffected base rows are not shuffled."""

        def merge_by_key(df: DataFrame) -> DataFrame:
            version_expr = "bigint(substr(write_id, 2, 10))"
            if self.spec.merge:
                return self.spec.merge.apply(df, self.spec.key, version_expr)
            return latest_per_key(df, self.spec.key, [version_expr])

        if updates_df.count() > MAX_BROADCAST_HASHES:
            return merge_by_key(base_df.unionByName(updates_df))
        key_hash = f"xxhash64({', '.join(self.spec.key)})"
        hashes_df = broadcast(updates_df.selectExpr(f"{key_hash} AS _changed"))
        matched_df, unmatched_df = (
            base_df.join(hashes_df, expr(f"{key_hash} = _changed"), how)
            for how in ("semi", "anti")
        )
        merged_df = merge_by_key(matched_df.unionByName(updates_df))
        return merged_df.union(unmatched_df.select(*merged_df.columns))

    def _write(
        self,
        df: DataFrame,
        batch: str | None = None,
        upsert: bool = False,
        keeping: Callable[[list[str]], list[str]] | None = None,
    ) -> DataFrame:
        """Write a new folder, retaining all existing folders or those selected by ``keeping``."""
        if batch is not None and (committed_df := self.batch(batch)) is not None:
            return committed_df
        if self.spec.columns:
            df = df.to(StructType.fromDDL(self.spec.columns))
        partition_by = list(self.spec.partition_by) or None
        if partition_by:
            df = repartition_for_write(df, partition_by)
        version = self.version()
        folder = f"write_id=v{version + 1:010}-{uuid4().hex[:12]}{_NAMED_BATCH_SUFFIX * (batch is not None)}"
        df.write.parquet(f"{self._data.path}/{folder}", partitionBy=partition_by)
        self._own_writes.append(folder)
        schema_json = df.schema.json()
        written_df = self._rows(schema_json, [folder])

        def register_write(commit: _Commit) -> None:
            commit.schema = schema_json
            commit.folders = [*(keeping or list)(commit.folders), folder]
            commit.upserted |= upsert
            if batch is not None:
                commit.batches.append((batch, folder))

        if not version or keeping or batch is not None or not written_df.isEmpty():
            self._commit(register_write)
        return written_df
