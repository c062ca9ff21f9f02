"""A combined quality gate for all check types. Any must-pass failure blocks gold and the marts."""

from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendlake.defaults import AS_OF
from lendlake.functions.sql import exprs, literal, literals
from lendlake.functions.times import DateRange, calendar_day
from lendlake.plans.ingest.bureau import BUREAU
from lendlake.plans.ingest.loading import conform_once
from lendlake.plans.ingest.profiles import PROFILES
from lendlake.plans.monitoring.feed_checks import (
    export_quality,
    file_quality,
    fraud_coverage,
)
from lendlake.plans.quality.alerts import ALERTS, build_run_alerts
from lendlake.plans.quality.declared_sql import CONFORMED_TABLES
from lendlake.plans.quality.gate import RESULTS, QualityRun
from lendlake.plans.quality.markers import LAYERS, MARKERS
from lendlake.plans.quality.rules import (
    MUST_PASS,
    WARN,
    Result,
    Rule,
    Violations,
    catalogue_rules,
    evaluate,
)
from lendlake.plans.quality.runs import RUNS
from lendlake.plans.quality.shipped import get_builtin_rules
from lendlake.plans.quality.stamps import vouch_for_layers
from lendlake.plans.reconciliation.cross_store import reconcile
from lendlake.plans.schemas.validation import (
    JSON_FEEDS,
    find_payload_violations,
    row_violations,
    snapshot_violations,
)
from lendlake.session import run_concurrently
from lendlake.sources.folders import create_small_df
from lendlake.sources.lake import Lake
from lendlake.sources.runs import new_run_id

# These are derived from all other layers, so a failure in any layer blocks them.
DERIVED_LAYERS = frozenset({"gold", "mart"})
# Warn only: a file contains many rows, so object and row counts differ even on healthy days.
ADVISORY_RECONCILIATIONS = frozenset({"bronze_silver"})

_IS_BLOCKING = f"severity = {literal(MUST_PASS)} AND NOT passed"


def contract_checks() -> list[Rule]:
    """Return one rule per data contract monitor, named after its job and covering all history."""

    def check_payloads(lake: Lake) -> DataFrame:
        objects = lake.table("bronze_objects").filter(
            f"source IN ({literals(JSON_FEEDS)})"
        )
        return find_payload_violations(objects, lake.catalogue)

    def check_bureau_files(lake: Lake) -> DataFrame:
        return file_quality(BUREAU.objects(lake))

    def check_exports(lake: Lake) -> DataFrame:
        return export_quality(PROFILES.objects(lake))

    checks = [
        ("payload_contract_violations", "silver", check_payloads, "true", "object_id"),
        # Bureau row IDs contain a national ID (PII), so only the source is sampled.
        ("row_contract_validation", "silver", row_violations, "true", "source"),
        (
            "snapshot_contract_violations",
            "gold",
            snapshot_violations,
            "true",
            "snapshot_id",
        ),
        (
            "bureau_file_quality",
            "silver",
            check_bureau_files,
            "NOT passed",
            "object_id",
        ),
        (
            "profile_snapshot_quality",
            "silver",
            check_exports,
            "NOT must_pass",
            "snapshot_date",
        ),
        ("fraud_coverage_daily", "silver", fraud_coverage, "NOT covered", "day"),
    ]
    return [
        Rule(name, MUST_PASS, layer, measure=Violations(*args))
        for name, layer, *args in checks
    ]


def _run_reconciliations(
    lake: Lake, run_id: str, as_of: datetime, days: DateRange
) -> list[Result]:
    return [
        Result(
            Rule(
                name,
                WARN if name in ADVISORY_RECONCILIATIONS else MUST_PASS,
                "cross_db",
            ),
            "failed" if failure_count else "passed",
            metric_value=failure_count,
        )
        for name, failure_count in reconcile(lake, run_id, as_of, days).items()
    ]


def _run_all_checks(lake: Lake, run: QualityRun, days: DateRange) -> DataFrame:
    conform_once(lake, *CONFORMED_TABLES.values())
    as_of = run.executed_at
    declared_rules = catalogue_rules(lake.catalogue, calendar_day(as_of))
    checks = {
        "catalogue": partial(
            evaluate, lake, [rule for rule in declared_rules if rule.enabled], as_of
        ),
        "shipped": partial(evaluate, lake, get_builtin_rules(as_of), as_of),
        "contract": partial(evaluate, lake, contract_checks(), as_of),
        "reconciliation": partial(
            _run_reconciliations, lake, run.dq_run_id, as_of, days
        ),
    }
    results_by_kind = dict(
        zip(checks, run_concurrently(lake.spark, *checks.values()), strict=True)
    )
    completed_run = replace(
        run,
        results=[result for results in results_by_kind.values() for result in results],
    )
    kinds = (kind for kind, results in results_by_kind.items() for _ in results)
    rows = (
        row | {"kind": kind}
        for row, kind in zip(completed_run.result_rows(), kinds, strict=True)
    )
    return create_small_df(lake.spark, rows, RESULTS.columns)


def _summarize_run(results: DataFrame) -> DataFrame:
    return results.groupBy("dq_run_id", "executed_at").agg(
        *exprs(
            """'{"gate": "reconciled"}' AS run_scope""",
            "'succeeded' AS status",
            "'gold' AS publish_layer",
            "collect_list(struct(rule_id, severity, layer, passed, violation_count)) AS results",
            """collect_list(struct(rule_id AS name, layer, passed))
               FILTER (WHERE kind = 'reconciliation') AS reconciliations""",
        )
    )


def _publishable_layers(results: DataFrame) -> set[str]:
    blocked_by_layer = dict(
        results.groupBy("layer").agg(*exprs(f"bool_or({_IS_BLOCKING})")).collect()
    )
    blocked_layers = {
        layer for layer, is_blocked in blocked_by_layer.items() if is_blocked
    }
    return (
        blocked_by_layer.keys()
        - blocked_layers
        - (DERIVED_LAYERS if blocked_layers else set())
    )


def reconciled_publish_gate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
    as_of: datetime = AS_OF,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Run catalogue rules, built-in rules, contract checks and reconciliations as one gate.

    Gold and the marts are published only if every must-pass check passes; other layers depend only
    on their own checks. ``since`` and ``until`` limit the reconciliation date range. Markers
    advance last, based on the stored results, so retrying a run ID resumes that run idempotently.
    """
    lake = Lake(spark, input_dir, output_dir)
    run_id = run_id or new_run_id()
    results_table = lake.stored(RESULTS)
    if (results := results_table.batch(run_id)) is None:
        run = QualityRun([], as_of, scope={}, dq_run_id=run_id)
        results = _run_all_checks(lake, run, DateRange(since, until))
        vouch_for_layers(lake, dict.fromkeys(_publishable_layers(results), run_id))
        results = results_table.append(results, run_id)
    lake.stored(ALERTS).append(build_run_alerts(_summarize_run(results)), run_id)
    lake.stored(RUNS).append(_summarize_run(results), run_id)

    passed_layers = _publishable_layers(results)
    is_published = (
        f"layer IN ({literals(sorted(passed_layers))})" if passed_layers else "false"
    )
    if passed_layers.intersection(LAYERS):
        markers = results.filter(
            f"{is_published} AND layer IN ({literals(LAYERS)})"
        ).selectExpr(
            "layer",
            "executed_at AS last_green_at",
            "current_timestamp() AS recorded_at",
            "dq_run_id AS last_green_run_id",
        )
        lake.stored(MARKERS).upsert(markers.distinct(), run_id)
    return results.selectExpr(
        "kind",
        "rule_id AS check_id",
        "layer",
        "severity",
        "passed",
        f"{_IS_BLOCKING} AS blocking",
        f"{is_published} AS published",
    )
