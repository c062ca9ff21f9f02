"""Hourly arrival counts of the landing stream."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.sql import exprs
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec
from lendlake.streaming.runner import run_stream

FEED_VOLUME = TableSpec("quality/feed_volume_hourly", key=("source", "hour_start"))


def stream_feed_volume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count arrivals and bytes per feed and hour, as input for the volume detectors.

    The state is one row per feed and hour, small enough to keep every window open for late data.
    """
    lake = Lake(spark, input_dir, output_dir)
    hourly_df = (
        lake.stream("bronze_objects", files_per_batch)
        .groupBy(*exprs("source", "window(received_at, '1 hour') AS hour"))
        .agg(
            *exprs(
                "count(*) AS objects",
                "sum(octet_length(body)) AS total_bytes",
                "bigint(max(octet_length(body))) AS max_bytes",
            )
        )
        .selectExpr(
            "source", "hour.start AS hour_start", "objects", "total_bytes", "max_bytes"
        )
    )
    upsert = lake.stored(FEED_VOLUME).upsert
    return run_stream(lake, "feed_volume", hourly_df, upsert, FEED_VOLUME, interval)
