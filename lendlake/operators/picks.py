"""Deduplication by key. Uses aggregates, not windows, so hot keys are reduced before the shuffle."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendlake.functions.sql import exprs, struct_of


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, sorted by ``order_by`` with nulls first."""
    return _pick_per_key(df, key, order_by, "max_by")


def earliest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by`` with nulls first."""
    return _pick_per_key(df, key, order_by, "min_by")


def _pick_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_struct = struct_of(column for column in df.columns if column not in key)
    agg_expr = expr(f"{agg_func}({value_struct}, {struct_of(order_by)}) AS _picked")
    return df.groupBy(*key).agg(agg_expr).selectExpr(*key, "_picked.*")


@dataclass(frozen=True)
class Pick:
    """Sort columns (``by``) and value columns that are selected together from a single row.

    Rows whose first sort column is null are ignored.
    """

    by: tuple[str, ...]
    values: tuple[str, ...]

    def aggregate(self, agg_func: str, tie_breaker: str) -> str:
        row_struct = struct_of([*self.by, *self.values])
        sort_key = struct_of([*self.by, tie_breaker])
        return f"{agg_func}({row_struct}, {sort_key}) FILTER (WHERE {self.by[0]} IS NOT NULL)"


@dataclass(frozen=True)
class MergeRule:
    """A rule for merging rows with the same key, independent of row order and batching."""

    earliest: Pick | None = None
    latest: Pick | None = None
    summed: tuple[str, ...] = ()

    def keeping(self, columns: Collection[str]) -> Self:
        """Return a copy with the picked values limited to ``columns``.

        The optimizer cannot prune columns inside an aggregated struct.
        """

        def prune_values(pick: Pick | None) -> Pick | None:
            return pick and Pick(
                pick.by, tuple(column for column in pick.values if column in columns)
            )

        return replace(
            self, earliest=prune_values(self.earliest), latest=prune_values(self.latest)
        )

    def apply(
        self, df: DataFrame, key: Sequence[str], revision: str = "0"
    ) -> DataFrame:
        """Merge to one row per key, breaking ties by the highest ``revision``."""
        pick_exprs = {}
        if self.earliest:
            pick_exprs["_earliest"] = self.earliest.aggregate("min_by", f"-{revision}")
        if self.latest:
            pick_exprs["_latest"] = self.latest.aggregate("max_by", revision)
        sum_exprs = [
            f"CAST(sum({column}) AS {df.schema[column].dataType.simpleString()}) AS {column}"
            for column in self.summed
        ]
        merged_df = df.groupBy(*key).agg(
            *exprs(
                *(f"{agg_expr} AS {name}" for name, agg_expr in pick_exprs.items()),
                *sum_exprs,
            )
        )
        return merged_df.selectExpr(
            *key, *(f"{name}.*" for name in pick_exprs), *self.summed
        )
