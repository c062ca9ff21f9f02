"""Spark session configuration and helpers for running independent actions concurrently."""

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event, Thread
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Spark redacts settings with "secret" in their name from its logs.
WEBHOOK_SECRET_SETTING = "spark.lendlake.webhook.secret"
ERASURE_SALT_SETTING = "spark.lendlake.erasure.secret"

# A JSON object with duplicate keys is still valid; the last value is used.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Jobs apply these only if the session has not already set them.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

STREAM_SETTINGS = {
    # Advance the watermark so requests time out even when the response stream is idle.
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
    # Use one state store per partition for stream-stream joins instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Keep state on disk and off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SQL_REDACTION_SETTING = "spark.sql.redaction.string.regex"
_CORE_REDACTION_SETTING = "spark.redaction.string.regex"
_PADDED_HMAC_KEY_PATTERN = "(?:0x|X')[0-9A-F]{128}"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike Spark's default INT96 encoding, this supports predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs run many small queries, so per-query planning and compilation overhead adds up.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's config, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("lendlake")
    if master:
        builder = builder.master(master)
    merged = {
        **RECOMMENDED_SETTINGS,
        **DEFAULT_SETTINGS,
        **REQUIRED_SETTINGS,
        **(settings or {}),
    }
    return builder.config(map=merged).getOrCreate()


def apply_required_settings(spark: SparkSession) -> None:
    """Apply the settings that jobs require and redact signing keys from query plans and logs.

    The settings must remain after the job returns because its result is evaluated lazily. The
    caller's tuning settings and redaction pattern are preserved.
    """
    for name, value in (
        _get_missing_settings(spark, DEFAULT_SETTINGS) | REQUIRED_SETTINGS
    ).items():
        spark.conf.set(name, value)
    pattern = spark.conf.get(_SQL_REDACTION_SETTING, None) or spark.conf.get(
        _CORE_REDACTION_SETTING, ""
    )
    if _PADDED_HMAC_KEY_PATTERN not in pattern:
        spark.conf.set(
            _SQL_REDACTION_SETTING,
            "|".join(filter(None, [_PADDED_HMAC_KEY_PATTERN, pattern])),
        )


@contextmanager
def falling_back_to(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that the session has not already set."""
    missing_settings = _get_missing_settings(spark, settings)
    for name, value in missing_settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)


def _get_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def get_secret(spark: SparkSession, name: str) -> str:
    """Return a secret from the session config or the environment, raising if it is not set.

    For example, ``spark.lendlake.webhook.secret`` falls back to ``LENDLAKE_WEBHOOK_SECRET``.
    """
    env_var = name.removeprefix("spark.").replace(".", "_").upper()
    if value := spark.conf.get(name, None) or os.environ.get(env_var):
        return value
    raise RuntimeError(f"set {name}, or the environment variable {env_var}")


@contextmanager
def time_limit(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """Cancel the block's Spark jobs and raise TimeoutError after ``seconds``, unless it is None."""
    if seconds is None:
        yield
        return
    tag = f"time-limit-{uuid4().hex}"
    finished = Event()
    timed_out = Event()

    def cancel_on_timeout() -> None:
        # Cancel repeatedly, since there may be no active job to cancel between stages.
        wait_seconds = seconds
        while not finished.wait(wait_seconds):
            timed_out.set()
            spark.sparkContext.cancelJobsWithTag(tag)
            wait_seconds = 1

    spark.sparkContext.addJobTag(tag)
    Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if timed_out.is_set():
            raise TimeoutError(f"cancelled after {seconds} seconds") from error
        raise
    finally:
        finished.set()
        spark.sparkContext.removeJobTag(tag)


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently and return their results in order.

    All actions finish before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
