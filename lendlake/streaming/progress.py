"""Stream lag monitoring, based on metrics observed during each micro-batch."""

import json
import time
from contextlib import suppress
from datetime import datetime, timedelta
from queue import Empty, Queue

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from lendlake.functions.sql import exprs, literal
from lendlake.functions.times import elapsed
from lendlake.plans.quality.alerts import raise_alert
from lendlake.sources.folders import create_small_df
from lendlake.sources.lake import Lake
from lendlake.sources.runs import new_run_id

# Maximum lag between a delivery's arrival and promotion, which also limits micro-batch duration.
MAX_LAG_SETTING = "spark.lendlake.stream.maxLagMinutes"
DEFAULT_MAX_LAG_MINUTES = 10

PROGRESS_SCHEMA = """
    stream string, batch_id bigint, triggered_at timestamp, duration_ms bigint, arrivals bigint,
    backlog bigint, lag_minutes double, least_lag_minutes double, state_rows bigint,
    dropped_as_late bigint, watermark timestamp"""

_PROGRESS_FOLDER = "audit/stream_progress"
_OBSERVATION_NAME = "arrivals"
_POLL_SECONDS = 1
_LAST_EVENT_SECONDS = 30


def _get_max_lag_minutes(lake: Lake) -> float:
    return float(lake.spark.conf.get(MAX_LAG_SETTING, None) or DEFAULT_MAX_LAG_MINUTES)


def observe_lag(
    lake: Lake, stream: DataFrame, arrival_col: str, as_of: datetime | None = None
) -> DataFrame:
    """Attach lag metrics to a stream, measured at the start of each micro-batch or at ``as_of``.

    ``lag_minutes`` is the maximum lag, and ``backlog`` counts the rows over the lag threshold.
    """
    now = literal(as_of) if as_of else "current_timestamp()"
    lag_minutes = elapsed(arrival_col, now, timedelta(minutes=1))
    metrics = exprs(
        "count(*) AS arrivals",
        f"count_if({lag_minutes} > {literal(_get_max_lag_minutes(lake))}) AS backlog",
        f"max({lag_minutes}) AS lag_minutes",
        f"min({lag_minutes}) AS least_lag_minutes",
    )
    return stream.observe(_OBSERVATION_NAME, *metrics)


def stream_progress(lake: Lake) -> DataFrame:
    """Return one ``PROGRESS_SCHEMA`` row per completed micro-batch, across all streams."""
    if not (folder := lake.folder(_PROGRESS_FOLDER)).exists():
        return create_small_df(lake.spark, [], PROGRESS_SCHEMA)
    return lake.spark.read.schema(PROGRESS_SCHEMA).json(folder.path)


class ProgressMonitor(StreamingQueryListener):
    """Logs micro-batch progress for the query named ``query_name`` and alerts if it stalls."""

    def __init__(self, lake: Lake, stream: str):
        self.query_name = f"{stream}-{new_run_id()}"
        self._lake = lake
        self._stream = stream
        self._folder = lake.folder(_PROGRESS_FOLDER)
        self._ended_runs: Queue[str] = Queue()
        self._batches = 0
        self._moved_at = time.monotonic()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """No-op: there is no progress to log yet."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.name != self.query_name or "addBatch" not in progress.durationMs:
            return
        self._batches, self._moved_at = self._batches + 1, time.monotonic()
        metrics = progress.observedMetrics.get(_OBSERVATION_NAME)
        state_ops = progress.stateOperators
        entry = (metrics.asDict() if metrics else {}) | {
            "stream": self._stream,
            "batch_id": progress.batchId,
            "triggered_at": progress.timestamp,
            "duration_ms": progress.batchDuration,
            "state_rows": sum(operator.numRowsTotal for operator in state_ops),
            "dropped_as_late": sum(
                operator.numRowsDroppedByWatermark for operator in state_ops
            ),
            "watermark": progress.eventTime.get("watermark"),
        }
        self._folder.create_text(
            f"{self._stream}-{progress.batchId}.json", json.dumps(entry)
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self._ended_runs.put(str(event.runId))

    def watch(self, query: StreamingQuery) -> None:
        """Block until the query terminates and its last batch is logged.

        A stalled query emits no listener events, so stalls are detected by polling here.
        """
        timeout_seconds = 60 * _get_max_lag_minutes(self._lake)
        alerted_batch = None
        while not query.awaitTermination(_POLL_SECONDS):
            if not query.status["isTriggerActive"]:
                self._moved_at = time.monotonic()
            elif (
                time.monotonic() - self._moved_at > timeout_seconds
                and alerted_batch != self._batches
            ):
                alerted_batch = self._batches
                alert_key = f"{self.query_name}-{alerted_batch}"
                raise_alert(
                    self._lake, alert_key, "A stream has stalled", [self._stream]
                )
        # Listener events are delivered in order, but can arrive after the query has terminated.
        with suppress(Empty):
            while self._ended_runs.get(timeout=_LAST_EVENT_SECONDS) != query.runId:
                pass
