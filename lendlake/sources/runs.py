"""The run log, which records each job run's start time and final status."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession

from lendlake.operators.picks import latest_per_key
from lendlake.sources.folders import Folder

RUN_LOG_SCHEMA = """
    run_id string, job string, scope string, trigger_type string, parser_version string,
    status string, started_at timestamp, ended_at timestamp, objects_read bigint,
    rows_stored bigint, notes string"""


def new_run_id() -> str:
    """Generate a random run id. Call this once per run, never inside a Spark task."""
    return str(uuid4())


@dataclass
class Run:
    """A single job attempt. The job populates the counts and notes before it finishes."""

    job: str
    scope: str | None = None
    trigger_type: str = "schedule"
    parser_version: str | None = None
    run_id: str = field(default_factory=new_run_id)
    status: str = "STARTED"
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    ended_at: datetime | None = None
    objects_read: int | None = None
    rows_stored: int | None = None
    notes: str | None = None


class RunLog:
    """Stores one JSON file per event. Writes need no executors, so failures can still be logged."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    @contextmanager
    def record(self, job: str, **details: str | None) -> Iterator[Run]:
        """Log a run as STARTED, then as SUCCEEDED or, if the block raises, FAILED."""
        run = Run(job, **details)
        self._write(run)
        try:
            yield run
            run.status = "SUCCEEDED"
        except BaseException as error:
            # Log only the exception type, because Spark error messages may contain PII.
            run.status, run.notes = "FAILED", type(error).__name__
            raise
        finally:
            run.ended_at = datetime.now(UTC)
            self._write(run)

    def read(self) -> DataFrame:
        """Return the latest state of each run. Killed runs remain STARTED."""
        return latest_per_key(self._events(), ["run_id"], ["ended_at"])

    def succeeded(self, condition: str) -> dict[tuple[str, str], Row]:
        """Return the latest successful run matching ``condition`` for each job and scope."""
        if not self._folder.exists():
            return {}
        runs_df = self._events().filter(f"status = 'SUCCEEDED' AND ({condition})")
        latest_df = latest_per_key(runs_df, ["job", "scope"], ["ended_at"])
        return {(run.job, run.scope): run for run in latest_df.collect()}

    def _events(self) -> DataFrame:
        return self._spark.read.schema(RUN_LOG_SCHEMA).json(self._folder.path)

    def _write(self, run: Run) -> None:
        event = json.dumps(asdict(run), default=datetime.isoformat)
        self._folder.create_text(f"{run.run_id}-{run.status.lower()}.json", event)
