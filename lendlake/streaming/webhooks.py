"""Streaming jobs that ingest, deduplicate and upsert screening webhooks."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendlake.defaults import AS_OF
from lendlake.functions.sql import exprs, literal
from lendlake.functions.times import day_of
from lendlake.operators.joins import prefilter
from lendlake.operators.picks import MergeRule, earliest_per_key
from lendlake.plans.ingest.loading import OBJECT_METADATA_COLUMNS
from lendlake.plans.ingest.screenings import SCREENINGS, validate_deliveries
from lendlake.session import run_concurrently
from lendlake.sources.folders import create_small_df
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec
from lendlake.streaming.progress import observe_lag, stream_progress
from lendlake.streaming.relay import Relay
from lendlake.streaming.runner import consume, run_stream

# Minimum time a message is retained in Spark's state store.
DEDUP_WINDOW = timedelta(days=7)

ACCEPTED_BODIES = TableSpec("bronze/accepted_webhooks", partition_by=("ingest_date",))
ACCEPTED_DELIVERIES = TableSpec("audit/accepted_webhooks")
REJECTED_DELIVERIES = TableSpec("quarantine/refused_webhooks")
DISTINCT_MESSAGES = TableSpec(
    "bronze/distinct_webhooks",
    key=("event_id", "sha256_hex"),
    columns="event_id string, sha256_hex string, object_id bigint, received_at timestamp",
)
DEAD_LETTERS = TableSpec("quarantine/screening_dead_letters")
DELIVERY_COUNTS = TableSpec(
    "silver/screening_deliveries",
    key=("aml_event_id",),
    merge=MergeRule(summed=("deliveries",)),
)


def _read_webhook_stream(lake: Lake, files_per_batch: int | None) -> DataFrame:
    return lake.stream("bronze_objects", files_per_batch).filter("source = 'aml'")


def aml_webhook_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    secret: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate incoming screening webhooks, store accepted payloads raw and dead-letter the rest.

    Returns each delivery's validation result and the HTTP status to return to the sender.
    """
    lake = Lake(spark, input_dir, output_dir)
    deliveries_df = validate_deliveries(
        _read_webhook_stream(lake, files_per_batch), secret or lake.webhook_secret
    )
    validated_df = deliveries_df.selectExpr(
        "* EXCEPT (payload, signature)",
        f"{day_of('received_at')} AS ingest_date",
        """CASE verdict WHEN 'accepted' THEN 200 WHEN 'invalid_signature' THEN 401 ELSE 400 END
           AS http_status""",
    )
    result_cols = ("verdict", "http_status", "event_id", "ingest_date")

    def route_deliveries(batch_df: DataFrame, batch: str) -> None:
        accepted_df = batch_df.filter("http_status = 200")
        rejected_df = batch_df.filter("http_status != 200")
        raw_cols = ("object_id", "object_key", "received_at", "body")
        writes = {
            ACCEPTED_BODIES: accepted_df.selectExpr(
                *raw_cols, "event_id", "ingest_date"
            ),
            ACCEPTED_DELIVERIES: accepted_df.selectExpr(
                *OBJECT_METADATA_COLUMNS, *result_cols, f"{literal(batch)} AS batch"
            ),
            REJECTED_DELIVERIES: rejected_df.selectExpr(*raw_cols, *result_cols),
        }
        run_concurrently(
            spark,
            *(
                partial(lake.stored(spec).append, df, batch)
                for spec, df in writes.items()
            ),
        )

    accepted_df = run_stream(
        lake,
        "webhook_intake",
        validated_df,
        route_deliveries,
        ACCEPTED_DELIVERIES,
        interval,
    )
    results_df = accepted_df.unionByName(
        lake.stored(REJECTED_DELIVERIES).read(), allowMissingColumns=True
    )
    return results_df.selectExpr(
        "object_id", "verdict", "http_status", "event_id", "sha256_hex", "ingest_date"
    )


def stream_aml_dedupe(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Drop byte-identical duplicates from an at-least-once webhook stream, keeping updates.

    Each micro-batch is deduplicated first, so a burst of one message cannot skew a single task.
    Recent messages are then checked against Spark's state store, which expires with the watermark,
    and older ones against the keys in the stored table.
    """
    lake = Lake(spark, input_dir, output_dir)
    messages_table = lake.stored(DISTINCT_MESSAGES)
    key_cols = list(DISTINCT_MESSAGES.key)

    def append_new(batch_df: DataFrame, batch: str) -> None:
        if not batch_df.isEmpty():
            expired_df = messages_table.read().filter(relay.is_late("received_at"))
            new_df = batch_df.join(
                prefilter(expired_df, batch_df, "sha256_hex"), key_cols, "left_anti"
            )
            messages_table.append(new_df.withColumnRenamed("at", "received_at"), batch)

    def drop_recent_duplicates(deliveries_df: DataFrame) -> DataFrame:
        return deliveries_df.dropDuplicatesWithinWatermark(key_cols)

    def deduplicate_batch(batch_df: DataFrame, batch: str) -> None:
        relay.send(earliest_per_key(batch_df, key_cols, ["at", "object_id"]), batch)

    relay = Relay(
        lake, "recent_webhooks", DEDUP_WINDOW, drop_recent_duplicates, append_new
    )
    accepted_df = (
        validate_deliveries(
            _read_webhook_stream(lake, files_per_batch), lake.webhook_secret
        )
        .filter("verdict = 'accepted'")
        .selectExpr(
            "event_id",
            "sha2(body, 256) AS sha256_hex",
            "object_id",
            "received_at AS at",
        )
    )
    if not messages_table.exists():
        messages_table.append(create_small_df(spark, [], DISTINCT_MESSAGES.columns))
    consume(
        lake,
        "webhook_dedupe",
        observe_lag(lake, accepted_df, "at"),
        deduplicate_batch,
        interval,
    )
    return messages_table.read()


def _promote_screenings(
    lake: Lake,
    files_per_batch: int | None,
    interval: str | None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Upsert the stream into the screening table and return the delivery count per event."""

    def promote_batch(batch_df: DataFrame, batch: str) -> None:
        counts_df = (
            batch_df.filter("error IS NULL")
            .groupBy("aml_event_id")
            .agg(*exprs("count(*) AS deliveries"))
        )
        rejected_df = batch_df.filter("error IS NOT NULL").selectExpr(
            "object_id", "received_at", "error"
        )
        run_concurrently(
            lake.spark,
            partial(
                lake.stored(SCREENINGS.table).upsert, SCREENINGS.merged(batch_df), batch
            ),
            partial(lake.stored(DELIVERY_COUNTS).upsert, counts_df, batch),
            partial(lake.stored(DEAD_LETTERS).append, rejected_df, batch),
        )

    records_df = SCREENINGS.parse(lake, _read_webhook_stream(lake, files_per_batch))
    observed_df = observe_lag(lake, records_df, "received_at", as_of)
    return run_stream(
        lake, "screenings", observed_df, promote_batch, DELIVERY_COUNTS, interval
    )


def stream_aml_reconcile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Keep the screening table current from the webhook stream, and count each event's deliveries.

    The table matches the batch job's output regardless of delivery order or batch boundaries.
    """
    lake = Lake(spark, input_dir, output_dir)
    counts_df = _promote_screenings(lake, files_per_batch, interval)
    return (
        SCREENINGS.loaded(lake)
        .join(counts_df, "aml_event_id")
        .selectExpr(
            "aml_event_id",
            "full_name",
            "dob",
            "screening_ts",
            "status",
            "raw_object_id",
            "deliveries",
        )
    )


def stream_promotion_lag(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Promote pending webhooks, and report the lag and backlog of every micro-batch so far.

    Metrics are observed during processing, which avoids a second scan. ``backlog`` counts the
    deliveries over the lag threshold, which is ten minutes unless set in the session config.
    """
    lake = Lake(spark, input_dir, output_dir)
    _promote_screenings(lake, files_per_batch, None, as_of)
    return (
        stream_progress(lake)
        .filter("stream = 'screenings'")
        .selectExpr(
            "batch_id",
            "arrivals AS deliveries",
            "backlog",
            "lag_minutes",
            "least_lag_minutes",
            "backlog = 0 AS on_time",
        )
    )
