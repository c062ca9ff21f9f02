"""Configurable anomaly detectors that score a metric's latest sample against its baseline."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lendlake.defaults import AS_OF
from lendlake.functions.sql import literal, map_of
from lendlake.operators.baselines import (
    BASELINE_SAMPLES,
    METHODS,
    WARN_SCORE,
    trailing_samples,
    with_anomaly_scores,
)
from lendlake.plans.quality.declared_sql import run_declared_query
from lendlake.plans.quality.runs import RUNS
from lendlake.sources.config_files import read_config
from lendlake.sources.findings import ANOMALY_LOG, log_findings
from lendlake.sources.lake import Lake
from lendlake.sources.runs import new_run_id

SHIPPED_DETECTORS = Path(__file__).with_name("detectors.toml")
SEVERITIES = ("info", "warn", "page")


@dataclass(frozen=True)
class Detector:
    """A daily metric's SQL, returning ``(day, value)`` rows, and how to score its latest day."""

    detector_id: str
    method: str
    metric_sql: str
    layer: str = "gold"
    baseline_window: int = BASELINE_SAMPLES
    threshold: float = WARN_SCORE
    severity_below_threshold: str = "info"
    severity_at_threshold: str = "warn"
    severity_at_two_times_threshold: str = "page"
    metric_name: str | None = None

    def __post_init__(self) -> None:
        if self.method not in METHODS:
            raise ValueError(f"{self.detector_id}: unknown method {self.method!r}")
        if self.baseline_window < 1 or self.threshold <= 0:
            raise ValueError(
                f"{self.detector_id}: window and threshold must be positive"
            )
        if not set(self.severities) <= set(SEVERITIES):
            raise ValueError(
                f"{self.detector_id}: severities must be among {SEVERITIES}"
            )

    @property
    def severities(self) -> tuple[str, str, str]:
        """The severity this detector reports for each default level in ``SEVERITIES``."""
        return (
            self.severity_below_threshold,
            self.severity_at_threshold,
            self.severity_at_two_times_threshold,
        )


def load_detectors(path: str | Path = SHIPPED_DETECTORS) -> list[Detector]:
    """Load detectors from a config file's ``anomalies`` section, resolving threshold aliases."""
    aliases = {"threshold_sigma": "threshold", "threshold_k": "threshold"}
    return [
        Detector(**{aliases.get(key, key): value for key, value in config.items()})
        for config in read_config(path).get("anomalies", [])
    ]


def _query_samples(lake: Lake, detector: Detector, as_of: datetime) -> DataFrame:
    severity_map = dict(zip(SEVERITIES, detector.severities, strict=True))
    series = run_declared_query(lake, detector.metric_sql, as_of).toDF("at", "value")
    return series.selectExpr(
        "timestamp(at) AS at",
        "coalesce(double(value), 0) AS observed",
        f"{literal(detector.detector_id)} AS detector_id",
        f"{literal(detector.method)} AS method",
        f"{literal(detector.baseline_window)} AS needed",
        f"{literal(float(detector.threshold))} AS threshold",
        f"{map_of(severity_map)} AS reports",
    )


def _score_latest_samples(samples: DataFrame, max_window: int) -> DataFrame:
    """Score each detector's latest sample against a baseline of at most ``max_window`` samples."""
    latest = samples.selectExpr(
        "*",
        f"{trailing_samples(['detector_id'], 'at', max_window)} AS earlier",
        "first(at) OVER (PARTITION BY detector_id ORDER BY at) AS first_at",
        "lead(true) OVER (PARTITION BY detector_id ORDER BY at) AS followed",
    ).filter("followed IS NULL")
    baseline = (
        "IF(size(earlier) >= needed, slice(earlier, -needed, needed), NULL) AS baseline"
    )
    return with_anomaly_scores(latest.selectExpr("*", baseline)).selectExpr(
        "detector_id",
        "method",
        "IF(baseline IS NULL, NULL, observed) AS observed_value",
        "center AS baseline_value",
        "observed - center AS deviation",
        "score",
        "IF(baseline IS NULL, 'info', reports[severity]) AS severity",
        "baseline IS NULL AS cold_start",
        "date(first_at) AS window_start",
        "date(at) AS window_end",
    )


def anomaly_suite(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    detectors: str | Path | Sequence[Detector] | None = None,
    as_of: datetime = AS_OF,
    run_id: str | None = None,
) -> DataFrame:
    """Score the latest day of each monitored metric against its baseline, and log every score.

    A detector with too few samples reports a cold start instead of a score. The run is recorded
    in the data quality history for use by the scorecard, but publishes nothing.
    """
    if detectors is None or isinstance(detectors, str | Path):
        detectors = load_detectors(detectors or SHIPPED_DETECTORS)
    if not detectors:
        raise ValueError("no detectors are configured")
    lake = Lake(spark, input_dir, output_dir)
    run_id = run_id or new_run_id()
    samples = reduce(
        DataFrame.union,
        (_query_samples(lake, detector, as_of) for detector in detectors),
    )
    scores = _score_latest_samples(
        samples, max(detector.baseline_window for detector in detectors)
    )
    columns = (
        "detector_id",
        "method",
        "severity",
        "observed_value",
        "baseline_value",
        "score",
    )
    findings = log_findings(
        lake.stored(ANOMALY_LOG), scores, run_id, **{c: c for c in columns}
    )

    layers = map_of({detector.detector_id: detector.layer for detector in detectors})
    lake.stored(RUNS).insert_absent(
        findings.selectExpr(
            f"{literal(run_id)} AS dq_run_id",
            f"{literal(as_of)} AS executed_at",
            "'succeeded' AS status",
            f"""collect_list(struct(detector_id, {layers}[detector_id] AS layer, severity))
                AS anomalies""",
        )
    )
    return findings
