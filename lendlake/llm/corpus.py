"""Select ids and texts from a DataFrame of documents, and join results back to it."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from lendlake.llm.bloom import split_by_membership
from lendlake.sources.folders import materialize

# A document's sort position in the corpus: ordered by id, nulls last.
MAX_POSITION = 2**63 - 1
POSITION_EXPR = f"coalesce(doc_id, {MAX_POSITION}) AS position"

MAX_BROADCAST_BYTES = 48 << 20
_HASH_TABLE_ROW_BYTES = 32


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized DataFrame if its measured size fits; otherwise joins shuffle it."""
    return broadcast(df) if _is_broadcastable(df) else df


def prefiltered_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Inner-join wide rows to a materialized lookup table, shuffling few unmatched rows."""
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), join_key)
    hash_col = _temp_column_name()
    hashed_dfs = (
        side.withColumn(hash_col, xxhash64(join_key)) for side in (df, lookup_df)
    )
    candidates_df, _ = split_by_membership(*hashed_dfs, hash_col)
    return candidates_df.drop(hash_col).join(lookup_df, join_key)


def _is_broadcastable(df: DataFrame) -> bool:
    row_bytes = octet_length(to_json(struct("*"))) + _HASH_TABLE_ROW_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def array_or_empty(values: Column) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(values, array())


@dataclass(frozen=True)
class Corpus:
    """A DataFrame of documents, of which only an integer id column and a text column are read.

    Operators identify a document by its ``key``. Small results are joined back by broadcast. For
    larger results, only the rows that may have a match are shuffled.
    """

    rows: DataFrame
    id_column: str = "doc_id"
    text_column: str = "text"

    @property
    def id(self) -> Column:
        return col(self.id_column).cast("bigint")

    @property
    def text(self) -> Column:
        return text_or_empty(self.text_column)

    @cached_property
    def has_unique_ids(self) -> bool:
        n_rows, n_distinct_ids = self.rows.agg(
            count("*"), count_distinct(self.id)
        ).first()
        return n_rows == n_distinct_ids

    @property
    def key(self) -> Column:
        """A well-distributed 64-bit hash key for each document.

        XXH64 is a bijection on single 64-bit values, so unique ids give unique keys at any scale.
        If any ids are null or duplicated, the text is included in the hash to distinguish those
        documents, and a few collisions are then possible among billions of keys.
        """
        return (
            xxhash64(self.id) if self.has_unique_ids else xxhash64(self.id, self.text)
        )

    def without_repeats(self, derived_df: DataFrame) -> DataFrame:
        """Deduplicate rows derived from the corpus, unless its ids are already unique."""
        return derived_df if self.has_unique_ids else derived_df.distinct()

    def by_id(self) -> DataFrame:
        """Return ``(doc_id, text)`` for every row."""
        return self.rows.select(self.id, self.text).toDF("doc_id", "text")

    def texts(self) -> DataFrame:
        """Return ``(key, doc_id, text)`` for every row."""
        return self.rows.select(self.key, self.id, self.text).toDF(
            "key", "doc_id", "text"
        )

    def texts_of(self, keys_df: DataFrame) -> DataFrame:
        """Return distinct ``(key, doc_id, text)`` rows for the keys in ``keys_df``."""
        return self.without_repeats(self.all_texts_of(keys_df))

    def all_texts_of(self, keys_df: DataFrame) -> DataFrame:
        """Return ``(key, doc_id, text)`` rows for the keys in ``keys_df``, including duplicates."""
        distinct_keys_df = materialize(keys_df.select("key").distinct())
        return _joined(self.texts(), distinct_keys_df, "key", "left_semi")

    def annotated(
        self,
        results_df: DataFrame,
        build_columns: Callable[[Column], dict[str, Column]],
    ) -> DataFrame:
        """Left-join ``results_df`` and add columns built from each match (null if unmatched)."""
        key_col = _temp_column_name()
        result_col = _temp_column_name()
        lookup_df = materialize(results_df).select(
            col("key").alias(key_col), struct("*").alias(result_col)
        )
        joined_df = _joined(
            self.rows.withColumn(key_col, self.key), lookup_df, key_col, "left"
        )
        return joined_df.withColumns(build_columns(col(result_col))).drop(
            key_col, result_col
        )

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in ``excluded_df``."""
        return self._filtered(
            materialize(excluded_df.select("key").distinct()), "left_anti"
        )

    def once_each(self, keep_flags_df: DataFrame) -> DataFrame:
        """Return one row per retained document, given ``(key, kept)`` for every input row."""
        counts_df = keep_flags_df.groupBy("key", "kept").count()
        excluded_df = materialize(counts_df.filter("NOT kept OR count > 1"))
        unique_df = self._filtered(excluded_df, "left_anti")
        duplicate_keys_df = excluded_df.filter("kept")
        if duplicate_keys_df.isEmpty():
            return unique_df
        duplicates_df = self._filtered(duplicate_keys_df, "left_semi").select(
            self.key, struct("*")
        )
        deduped_df = (
            duplicates_df.toDF("key", "row")
            .groupBy("key")
            .agg(min_by("row", to_json("row")))
        )
        return unique_df.union(deduped_df.toDF("key", "row").select("row.*"))

    def _filtered(self, lookup_df: DataFrame, how: str) -> DataFrame:
        key_col = _temp_column_name()
        keys_df = lookup_df.select(col("key").alias(key_col))
        return _joined(
            self.rows.withColumn(key_col, self.key), keys_df, key_col, how
        ).drop(key_col)


def _joined(df: DataFrame, lookup_df: DataFrame, join_key: str, how: str) -> DataFrame:
    """Left-, semi- or anti-join wide rows to a materialized lookup table, shuffling few of them."""
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), join_key, how)
    candidates_df, unmatched_df = split_by_membership(df, lookup_df, join_key)
    joined_df = candidates_df.join(lookup_df, join_key, how)
    return (
        joined_df
        if how == "left_semi"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def _temp_column_name() -> str:
    return f"_{uuid4().hex}"
