"""Effective-dated catalogues: products, caps, risk parameters, feed schemas and quality rules.

An entry is effective from ``effective_from`` (inclusive) to ``effective_to`` (exclusive).
Overlapping entries for a key are resolved by latest ``effective_from``, then highest ``entry_id``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from lendlake.functions.sql import literal, struct_of
from lendlake.operators.joins import lookup_join
from lendlake.operators.picks import latest_per_key

PRECEDENCE_COLUMNS = ("effective_from", "entry_id")

# Catalogues up to this size on disk are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_BYTES = 4 << 20

# Rules and schemas are compiled into queries, so they are collected to the driver as configuration.
MAX_CONFIGURATION_ENTRIES = 50_000


def is_effective_on(date_expr: str, struct_col: str = "") -> str:
    """Return a SQL predicate for whether a row, or its ``struct_col``, is effective on a date."""
    prefix = f"{struct_col}." if struct_col else ""
    return f"({prefix}effective_from <= {date_expr} AND coalesce({date_expr} < {prefix}effective_to, true))"


def collect_config_entries(entries_df: DataFrame) -> list[Row]:
    """Collect entries to the driver, raising rather than truncating if they exceed the limit."""
    rows = entries_df.take(MAX_CONFIGURATION_ENTRIES + 1)
    if len(rows) > MAX_CONFIGURATION_ENTRIES:
        raise ValueError(f"more than {MAX_CONFIGURATION_ENTRIES} configuration entries")
    return rows


class Catalogue:
    """Lookups on ``reference_entries``, with the join strategy chosen by its size on disk."""

    def __init__(self, entries_df: DataFrame, size_bytes: int):
        self._small = size_bytes <= MAX_BROADCAST_BYTES
        self._entries = entries_df

    def entries(self, kind: str) -> DataFrame:
        """Return all entries of ``kind``, with its struct fields flattened into columns."""
        entries_df = self._entries.filter(
            f"kind = {literal(kind)} AND {kind} IS NOT NULL"
        ).selectExpr("entry_id", "effective_from", "effective_to", f"{kind}.*")
        return entries_df.coalesce(1) if self._small else entries_df

    def in_force(
        self, kind: str, key_cols: Sequence[str], as_of_date: date
    ) -> DataFrame:
        """Return the highest-precedence entry per key that is effective on ``as_of_date``."""
        return latest_per_key(
            self.entries(kind).filter(is_effective_on(literal(as_of_date))),
            key_cols,
            PRECEDENCE_COLUMNS,
        )

    def join(
        self, df: DataFrame, entries_df: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Left-join ``df`` to entries, or aggregated entries, which must be unique by ``on``."""
        if self._small:
            return df.join(broadcast(entries_df), list(on), "left")
        return lookup_join(df, entries_df, on)

    def with_entry(
        self,
        df: DataFrame,
        name: str,
        entries_df: DataFrame,
        on: Sequence[str],
        date_expr: str,
        prefer: Sequence[str] = (),
    ) -> DataFrame:
        """Add a struct column ``name`` holding the entry effective on each row's date, or null.

        This point-in-time join attaches each key's history as one array, avoiding fan-out and
        re-aggregation. Entries are ranked by ``prefer``, then ``PRECEDENCE_COLUMNS``, descending.
        """
        sort_cols = [*prefer, *PRECEDENCE_COLUMNS]
        fields = [
            *sort_cols,
            *(column for column in entries_df.columns if column not in sort_cols),
        ]
        history_df = entries_df.groupBy(*on).agg(
            expr(f"sort_array(collect_list({struct_of(fields)}), false) AS _history")
        )
        return self.join(df, history_df, on).selectExpr(
            "* EXCEPT (_history)",
            f"get(filter(_history, _entry -> {is_effective_on(date_expr, '_entry')}), 0) AS {name}",
        )
