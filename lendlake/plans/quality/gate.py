"""The quality gate: run the rules, record the results and publish the layers that pass."""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lendlake.defaults import AS_OF
from lendlake.functions.times import calendar_day
from lendlake.plans.quality.alerts import ALERTS, build_run_alerts
from lendlake.plans.quality.markers import LAYERS, MARKERS, latest_green_markers
from lendlake.plans.quality.rules import (
    Result,
    Rule,
    catalogue_rules,
    evaluate,
    load_rules,
)
from lendlake.plans.quality.runs import RUNS
from lendlake.plans.quality.stamps import vouch_for_layers
from lendlake.session import run_concurrently
from lendlake.sources.folders import create_small_df
from lendlake.sources.lake import Lake
from lendlake.sources.runs import new_run_id
from lendlake.sources.store import TableSpec

_RULE_COLUMNS = """
    rule_id string, layer string, severity string, dimension string, threshold_op string,
    threshold_value double"""

RULE_REGISTRY = TableSpec(
    "quality/rules",
    key=("rule_id",),
    columns=f"""
        {_RULE_COLUMNS}, sql_check string, sql_metric string, description string, owner string,
        targets array<map<string, string>>""",
)
RESULTS = TableSpec(
    "quality/results",
    columns=f"""
        dq_run_id string, executed_at timestamp, {_RULE_COLUMNS}, metric_value double,
        violation_count bigint, outcome string, passed boolean, run_green boolean,
        samples array<string>, note string, kind string""",
)


@dataclass(frozen=True)
class QualityRun:
    """Rule results that pass or fail as a unit, with an optional layer to publish on success."""

    results: Sequence[Result]
    executed_at: datetime
    scope: Mapping[str, str]
    publish_layer: str | None = None
    dq_run_id: str = field(default_factory=new_run_id)

    @property
    def green(self) -> bool:
        return not any(result.blocks for result in self.results)

    def result_rows(self) -> list[dict]:
        run_metadata = {
            "dq_run_id": self.dq_run_id,
            "executed_at": self.executed_at,
            "run_green": self.green,
        }
        result_fields = (
            "metric_value",
            "violation_count",
            "outcome",
            "passed",
            "samples",
            "note",
        )
        return [
            run_metadata
            | _rule_to_row(result.rule)
            | {name: getattr(result, name) for name in result_fields}
            for result in self.results
        ]

    def row(self) -> dict:
        return {
            "dq_run_id": self.dq_run_id,
            "executed_at": self.executed_at,
            "run_scope": json.dumps(dict(self.scope), sort_keys=True),
            "status": "succeeded",
            "publish_layer": self.publish_layer,
            "results": self.result_rows(),
        }


def _rule_to_row(rule: Rule) -> dict:
    return {
        name: value
        for name, value in vars(rule).items()
        if name not in ("measure", "scope")
    }


def record(
    lake: Lake, runs: Sequence[QualityRun], alert_on_green: bool = False
) -> DataFrame:
    """Persist quality runs and return their results.

    Results, alerts and stamped rows are written first, then the runs. Markers advance last.
    """

    def create_df(spec: TableSpec, rows: list[dict]) -> DataFrame:
        return create_small_df(lake.spark, rows, spec.columns)

    rules = [result.rule for run in runs for result in run.results]
    runs_df = create_df(RUNS, [run.row() for run in runs])
    results_df = create_df(RESULTS, [row for run in runs for row in run.result_rows()])
    valid_rules_df = create_df(
        RULE_REGISTRY, [_rule_to_row(rule) for rule in rules if not rule.defect()]
    )
    green_run_ids = {run.publish_layer: run.dq_run_id for run in runs if run.green}
    stored_results, *_ = run_concurrently(
        lake.spark,
        partial(lake.stored(RESULTS).append, results_df),
        partial(lake.stored(RULE_REGISTRY).upsert, valid_rules_df),
        partial(lake.stored(ALERTS).append, build_run_alerts(runs_df, alert_on_green)),
        partial(vouch_for_layers, lake, green_run_ids),
    )
    lake.stored(RUNS).append(runs_df)
    if green_run_ids.keys() & LAYERS:
        lake.stored(MARKERS).upsert(latest_green_markers(runs_df))
    return stored_results


def check_rules(
    lake: Lake, rules: Sequence[Rule], as_of: datetime, scope: Mapping[str, str]
) -> DataFrame:
    """Evaluate and record rules as a single run, without publishing a layer."""
    run = QualityRun(evaluate(lake, rules, as_of), as_of, scope)
    return record(lake, [run]).selectExpr(
        "rule_id", "severity", "metric_value", "passed"
    )


def publish_by_layer(
    lake: Lake,
    rules: Sequence[Rule],
    as_of: datetime,
    scope: Mapping[str, str],
    publish_layer: str | None,
    alert_on_green: bool = False,
    timeout_seconds: float | None = None,
) -> DataFrame:
    """Evaluate the rules, record one run per layer and publish each layer whose run is green."""
    if publish_layer not in (None, *LAYERS):
        raise ValueError(
            f"unknown layer {publish_layer!r}; choose from {', '.join(LAYERS)}"
        )
    selected_rules = [
        r for r in rules if r.applies_to(scope) and publish_layer in (None, r.layer)
    ]
    by_layer = defaultdict(list)
    for result in evaluate(lake, selected_rules, as_of, timeout_seconds):
        by_layer[result.rule.layer].append(result)
    runs = [
        QualityRun(results, as_of, scope, layer) for layer, results in by_layer.items()
    ]
    return record(lake, runs, alert_on_green).selectExpr(
        "rule_id",
        "layer",
        "severity",
        "metric_value",
        "outcome",
        "run_green AS published",
    )


def dq_run_and_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    rules: str | Path | Sequence[Rule] | None = None,
    scope: Mapping[str, str] | None = None,
    publish_layer: str | None = None,
    alert_on_green: bool = False,
    timeout_seconds: float | None = None,
) -> DataFrame:
    """Run the quality rules and publish each layer whose must-pass rules all pass.

    ``rules`` is a list or a config file path, and defaults to the catalogue rules in effect. Each
    layer's rules form one run; ``publish_layer`` runs only that layer. A must-pass rule that is
    invalid, does not run or exceeds ``timeout_seconds`` blocks its layer just as a failure does.
    """
    lake = Lake(spark, input_dir, output_dir)
    if rules is None:
        rules = catalogue_rules(lake.catalogue, calendar_day(as_of))
    elif isinstance(rules, str | Path):
        rules = load_rules(rules)
    return publish_by_layer(
        lake, rules, as_of, scope or {}, publish_layer, alert_on_green, timeout_seconds
    )
