"""Sweep-line overlap detection in Spark for half-open ``[start, end)`` intervals in documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead

_SWEEP_EVENTS = (
    "inline(array(struct(start AS edge, 1 AS step), struct(end AS edge, -1 AS step)))"
)


def covered(intervals: DataFrame, *by: str, depth: int = 1) -> DataFrame:
    """Return the maximal spans ``(key, *by, start, end)`` covered by at least ``depth`` intervals.

    Overlaps are computed per group of ``key`` and ``by`` columns, so each task only sorts the
    intervals of the documents in its partition.
    """
    group_cols = ["key", *by]
    events = intervals.repartition("key").selectExpr(*group_cols, _SWEEP_EVENTS)
    deltas = events.groupBy(*group_cols, "edge").agg(F.sum("step").alias("step"))
    window = Window.partitionBy(*group_cols).orderBy("edge")
    coverage = deltas.withColumn("level", F.sum("step").over(window))
    crossings = coverage.filter(f"(level >= {depth}) != (level - step >= {depth})")
    spans = crossings.withColumn("end", lead("edge").over(window)).filter(
        f"level >= {depth}"
    )
    return spans.selectExpr(*group_cols, "edge AS start", "end")


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Return ``(key, spans, length)``: each document's sorted, merged spans and total length."""
    return (
        covered(intervals)
        .groupBy("key")
        .agg(
            expr("sort_array(collect_list(struct(start, end))) AS spans"),
            expr("sum(end - start) AS length"),
        )
    )
