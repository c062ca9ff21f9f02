"""Data quality rule definitions, loading and evaluation."""

import operator
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, PythonException, UnknownException
from pyspark.sql import DataFrame, Row

from lendlake.functions.sql import exprs, literal
from lendlake.plans.quality.declared_sql import run_declared_query
from lendlake.session import run_concurrently, time_limit
from lendlake.sources.catalogue import Catalogue, collect_config_entries
from lendlake.sources.config_files import read_config
from lendlake.sources.lake import Lake

# Supported severities, quality dimensions and threshold operators.
MUST_PASS, WARN = "MUST_PASS", "WARN"
DIMENSIONS = (
    "completeness",
    "uniqueness",
    "validity",
    "consistency",
    "timeliness",
    "referential",
)
COMPARISONS = {
    "eq": operator.eq,
    "ne": operator.ne,
    "lt": operator.lt,
    "lte": operator.le,
    "gt": operator.gt,
    "gte": operator.ge,
}
MAX_SAMPLES = 10
# Above this many violating ids, it is rare for any of the ten sample hash buckets to be empty.
MAX_TALLIED_IDS = 48

# Columns containing PII, directly or inside documents. These are excluded from samples.
_PII_COLUMN_PATTERN = re.compile(
    r"full_name|\bdob\b|phone|email|emirates_id|\bbody\b|identity_summary|\binputs\b|match_details",
    re.IGNORECASE,
)
# SQLSTATE classes for query or data errors: unsupported, cardinality, data, syntax, user-raised.
_QUERY_ERROR_SQLSTATE_CLASSES = ("0A", "21", "22", "42", "P0")

Rows = Callable[[Lake], DataFrame]


@dataclass(frozen=True)
class Violations:
    """Counts the rows that match a predicate and samples their record ids.

    For pre-aggregated rows, ``weight`` is the number of records each row represents.
    """

    rows: Rows
    where: str
    record_id: str
    weight: str = "1"

    def prepared(self) -> str:
        """Return SQL that hashes a violating row's id into one of a fixed number of buckets."""
        return (
            f"IF({self.where}, pmod(xxhash64({self.record_id}), {MAX_SAMPLES}), NULL)"
        )

    def first_samples(self, df: DataFrame, id_counts: Row) -> list[str]:
        """Return the smallest violating ids, as a fallback for hash bucket collisions.

        ``id_counts`` contains every id if its counts sum to the total. Otherwise, rescan ``df``.
        """
        if sum(count for _, count in id_counts.ids) == id_counts.total:
            return sorted(record_id for record_id, _ in id_counts.ids)[:MAX_SAMPLES]
        ids_df = (
            df.filter(self.where).selectExpr(f"string({self.record_id}) AS id").dropna()
        )
        return [row.id for row in ids_df.distinct().orderBy("id").take(MAX_SAMPLES)]

    def aggregates(self, bucket_col: str) -> tuple[str, str, str]:
        # Taking the minimum id per bucket samples in a single pass and in constant memory,
        # regardless of the number of violations.
        sample_exprs = ", ".join(
            f"min(string({self.record_id})) FILTER (WHERE {bucket_col} = {bucket})"
            for bucket in range(MAX_SAMPLES)
        )
        # The sketch is exact until it overflows. It then evicts half of its ids, more than the
        # number requested, so the returned counts sum to less than the total.
        id_filter = f"FILTER (WHERE {bucket_col} IS NOT NULL AND ({self.record_id}) IS NOT NULL)"
        top_ids = f"approx_top_k(string({self.record_id}), {MAX_TALLIED_IDS}, {2 * MAX_TALLIED_IDS})"
        id_counts = (
            f"struct({top_ids} {id_filter} AS ids, count(*) {id_filter} AS total)"
        )
        return (
            f"coalesce(sum(IF({bucket_col} IS NULL, 0, {self.weight})), 0)",
            f"array({sample_exprs})",
            id_counts,
        )


@dataclass(frozen=True)
class Metric:
    """A single aggregate expression over the input rows."""

    rows: Rows
    value: str

    def prepared(self) -> str:
        return "NULL"

    def aggregates(self, _bucket_col: str) -> tuple[str, str, str]:
        return self.value, "array()", "NULL"


@dataclass(frozen=True)
class Rule:
    """A data quality metric and the threshold it must meet.

    The metric is the row count of ``sql_check``, the scalar result of ``sql_metric``, or a
    ``measure``. Measures over the same source share one scan. ``targets`` optionally lists the
    tables and columns that the rule covers, for the registry.
    """

    rule_id: str
    severity: str
    layer: str
    dimension: str | None = None
    measure: Violations | Metric | None = None
    sql_check: str | None = None
    sql_metric: str | None = None
    threshold_op: str = "lte"
    threshold_value: float = 0.0
    enabled: bool = True
    description: str | None = None
    owner: str | None = None
    scope: Mapping[str, str] = field(default_factory=dict)
    targets: Sequence[Mapping[str, str]] = ()

    def defect(self) -> str | None:
        """Return the validation error for the rule definition, or None if it is valid."""
        if self.severity not in (MUST_PASS, WARN):
            return f"unknown severity {self.severity!r}"
        if self.dimension not in (None, *DIMENSIONS):
            return f"unknown dimension {self.dimension!r}"
        if self.threshold_op not in COMPARISONS:
            return f"unknown threshold operator {self.threshold_op!r}"
        if sum(map(bool, (self.measure, self.sql_check, self.sql_metric))) != 1:
            return "needs exactly one of sql_check, sql_metric and measure"
        return None

    def applies_to(self, scope: Mapping[str, str]) -> bool:
        """Return whether the rule is enabled and its scope does not conflict with the run's."""
        return self.enabled and all(
            scope.get(key, value) == value for key, value in self.scope.items()
        )


@dataclass(frozen=True)
class Result:
    """A rule's outcome: ``passed``, ``failed``, ``invalid``, or ``error`` if execution failed."""

    rule: Rule
    outcome: str
    metric_value: float | None = None
    samples: Sequence[str] = ()
    note: str | None = None

    @property
    def passed(self) -> bool:
        return self.outcome == "passed"

    @property
    def blocks(self) -> bool:
        return self.rule.severity == MUST_PASS and not self.passed

    @property
    def violation_count(self) -> int | None:
        is_row_count = self.rule.sql_check or isinstance(self.rule.measure, Violations)
        return (
            int(self.metric_value)
            if is_row_count and self.metric_value is not None
            else None
        )


def catalogue_rules(catalogue: Catalogue, effective_date: date) -> list[Rule]:
    """Return the catalogue rules in effect on the given date, without validating them."""
    entries_df = catalogue.in_force("dq_rule", ["rule_id"], effective_date)
    entries = collect_config_entries(
        entries_df.drop("entry_id", "effective_from", "effective_to")
    )
    return [
        Rule(
            **{
                name: value
                for name, value in entry.asDict().items()
                if value is not None
            }
        )
        for entry in entries
    ]


def load_rules(path: str | Path) -> list[Rule]:
    """Load ``rules`` from a config file, raising ``ValueError`` if any rule is invalid."""
    rules = []
    for rule_config in read_config(path).get("rules", []):
        threshold = rule_config.pop("threshold", None) or {}
        rules.append(
            Rule(
                **rule_config, **{f"threshold_{key}": v for key, v in threshold.items()}
            )
        )
    if errors := [
        f"{rule.rule_id}: {rule.defect()}" for rule in rules if rule.defect()
    ]:
        raise ValueError("; ".join(errors))
    return rules


def evaluate(
    lake: Lake,
    rules: Iterable[Rule],
    as_of: datetime,
    timeout_seconds: float | None = None,
) -> list[Result]:
    """Evaluate rules concurrently, with one aggregation per scan. Errors are isolated per rule.

    Only one metric and a few samples per rule are collected to the driver. A scan that exceeds
    ``timeout_seconds`` is cancelled and reported as an error. Cluster and storage failures are
    unrelated to the rules, so they are raised for the run to be retried.
    """
    results, scans = [], defaultdict(list)
    for rule in rules:
        if validation_error := rule.defect():
            results.append(Result(rule, "invalid", note=validation_error))
        else:
            measure = rule.measure or _declared_measure(rule, as_of)
            scans[measure.rows].append((rule, measure))
    tasks = (
        partial(_evaluate_in_single_scan, lake, scan, timeout_seconds)
        for scan in scans.values()
    )
    scan_results = run_concurrently(lake.spark, *tasks)
    results += [result for scan in scan_results for result in scan]
    return sorted(results, key=lambda result: result.rule.rule_id)


def _declared_measure(rule: Rule, as_of: datetime) -> Violations | Metric:
    def run_query(lake: Lake) -> DataFrame:
        query_df = run_declared_query(lake, rule.sql_check or rule.sql_metric, as_of)
        columns = {f"_{i}": name for i, name in enumerate(query_df.columns)}
        non_pii_columns = {
            alias: name
            for alias, name in columns.items()
            if not _PII_COLUMN_PATTERN.search(name)
        }
        struct_args = ", ".join(
            f"{literal(name)}, {alias}" for alias, name in non_pii_columns.items()
        )
        return query_df.toDF(*columns).selectExpr(
            "_0 AS value", f"to_json(named_struct({struct_args})) AS record"
        )

    if rule.sql_check:
        return Violations(run_query, "true", "record")
    return Metric(
        run_query,
        "IF(count(*) > 1, raise_error('more than one row'), max(double(value)))",
    )


def _evaluate_in_single_scan(
    lake: Lake, measured: list[tuple[Rule, Violations | Metric]], timeout: float | None
) -> list[Result]:
    measures = {f"_measure{i}": measure for i, (_, measure) in enumerate(measured)}
    bucket_exprs = (
        f"{measure.prepared()} AS {name}" for name, measure in measures.items()
    )
    agg_exprs = (
        "struct(double({}) AS value, {} AS samples, {} AS tally)".format(
            *measure.aggregates(name)
        )
        for name, measure in measures.items()
    )
    try:
        df = measured[0][1].rows(lake)
        with time_limit(lake.spark, timeout):
            (agg_row,) = (
                df.selectExpr("*", *bucket_exprs).agg(*exprs(*agg_exprs)).collect()
            )
            return [
                _evaluate_threshold(rule, measure, df, *agg_values)
                for (rule, measure), agg_values in zip(measured, agg_row, strict=True)
            ]
    except (PySparkException, Py4JJavaError, ValueError, TimeoutError) as error:
        if not _is_rule_error(error):
            raise
        if len(measured) > 1:
            return [
                result
                for pair in measured
                for result in _evaluate_in_single_scan(lake, [pair], timeout)
            ]
        # Record only the error class, because Spark error messages may contain row data.
        condition = (
            error.getCondition() if isinstance(error, PySparkException) else None
        )
        return [Result(measured[0][0], "error", note=condition or type(error).__name__)]


def _is_rule_error(error: Exception) -> bool:
    if isinstance(error, Py4JJavaError):
        sqlstate_match = re.search(
            r"SQLSTATE: (\w{5})", error.java_exception.toString()
        )
        return bool(sqlstate_match) and sqlstate_match[1].startswith(
            _QUERY_ERROR_SQLSTATE_CLASSES
        )
    return not isinstance(error, PythonException | UnknownException)


def _evaluate_threshold(
    rule: Rule,
    measure: Violations | Metric,
    df: DataFrame,
    value: float | None,
    bucket_samples: list,
    id_counts: Row | None,
) -> Result:
    metric_value = value or 0.0
    note = "no value, taken as 0" if value is None else None
    if COMPARISONS[rule.threshold_op](metric_value, rule.threshold_value):
        return Result(rule, "passed", metric_value, note=note)
    samples = sorted(sample for sample in bucket_samples if sample is not None)
    if isinstance(measure, Violations) and len(samples) < min(
        metric_value, MAX_SAMPLES
    ):
        samples = measure.first_samples(df, id_counts)
    return Result(rule, "failed", metric_value, samples, note)
