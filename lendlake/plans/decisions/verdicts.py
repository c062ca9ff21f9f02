"""Record per-decision data quality results at decision time and verify them for audits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendlake.defaults import AS_OF
from lendlake.functions.documents import boolean_at, with_json_object
from lendlake.operators.joins import lookup_join
from lendlake.operators.picks import earliest_per_key
from lendlake.plans.decisions.evidence import SNAPSHOT_ORDER, SNAPSHOTS, all_snapshots
from lendlake.plans.decisions.inputs import with_latest_inputs
from lendlake.plans.decisions.replay import check_artifacts, verdicts
from lendlake.plans.decisions.snapshots import (
    FRAUD_SCORE_RULES,
    MODEL_RULE_VERSION,
    as_initial_snapshot,
    decision_runs,
    freeze,
    store_snapshots,
)
from lendlake.plans.quality.alerts import ALERTS, build_run_alerts
from lendlake.plans.quality.runs import BLOCKING_RESULTS, GREEN, all_runs
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec

# Must-pass rules that block a request, mapped to their failure conditions.
DECISION_TIME_RULES = {
    "gold_decision_requested_amount_positive": "requested_amount < 0",
    "silver_fraud_score_has_response_ts": (
        "fraud IS NOT NULL AND fraud.provider_response_ts IS NULL"
    ),
    **FRAUD_SCORE_RULES,
}

GATED_DECISIONS = TableSpec("gold/gated_decisions", key=("decision_id",))
QUALITY_EVIDENCE = TableSpec("audit/decision_quality")

_GATED_OCCASION = "gated"
_IS_GATED = f"occasion = '{_GATED_OCCASION}'"


def decision_time_gate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    model_rule_version: str = MODEL_RULE_VERSION,
) -> DataFrame:
    """Block requests that fail a decision-time rule, and record each result in a snapshot.

    Each request is evaluated once, in its own quality run. The snapshot hash covers the run ID,
    the rules checked and the failures, making them tamper-evident. The snapshot is stored first;
    the run, the gated decision and any alert are derived from it.
    """
    lake = Lake(spark, input_dir, output_dir)
    pending = decisions = lake.table("decisions")
    if (snapshot_table := lake.stored(SNAPSHOTS)).exists():
        pending = decisions.join(
            snapshot_table.read().filter(_IS_GATED), "decision_id", "left_anti"
        )
    enriched = as_initial_snapshot(
        with_latest_inputs(pending, lake, as_evidence=True), _GATED_OCCASION
    )
    objects = lake.table("bronze_objects")

    def build_gated_decisions(snapshots: DataFrame) -> DataFrame:
        outcomes = snapshots.filter(_IS_GATED).select(
            "decision_id", "dq_run_id", "failures"
        )
        return (
            decisions.drop("dq_run_id")
            .join(outcomes, "decision_id")
            .selectExpr(
                "* EXCEPT (decision_status, failures)",
                "IF(size(failures) = 0, decision_status, 'blocked') AS decision_status",
            )
        )

    def build_alerts(snapshots: DataFrame) -> DataFrame:
        return build_run_alerts(decision_runs(snapshots.filter(_IS_GATED)))

    stored_snapshots = store_snapshots(
        lake,
        freeze(enriched, objects, as_of, model_rule_version, DECISION_TIME_RULES),
        {GATED_DECISIONS: build_gated_decisions, ALERTS: build_alerts},
    )
    statuses = (
        lake.stored(GATED_DECISIONS).read().select("decision_id", "decision_status")
    )
    return (
        stored_snapshots.filter(_IS_GATED)
        .join(statuses, "decision_id")
        .selectExpr(
            "decision_id",
            "dq_run_id",
            "failures",
            "size(failures) = 0 AS must_pass",
            "decision_status",
            "payload",
            "sha256_hex",
        )
    )


def decision_quality_evidence(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the regulatory report on whether each decision passed data quality checks when made.

    A decision is clean if its earliest snapshot passes replay verification, the embedded quality
    result is a pass, and the decision's quality run passed. Otherwise ``verdict`` names the first
    failed check.
    """
    lake = Lake(spark, input_dir, output_dir)
    snapshots = all_snapshots(lake)
    summaries = with_json_object(snapshots, "dq_summary", "summary").selectExpr(
        "decision_id",
        *SNAPSHOT_ORDER,
        f"{boolean_at('summary', '$.must_pass')} AS embedded_pass",
    )
    replay_results = verdicts(
        snapshots, check_artifacts(snapshots, lake.table("bronze_objects"))
    )
    earliest_snapshots = earliest_per_key(
        summaries, ["decision_id"], SNAPSHOT_ORDER
    ).join(replay_results.select("snapshot_id", "verified"), "snapshot_id")
    runs = all_runs(lake).selectExpr(
        "dq_run_id",
        f"sort_array(array_distinct({BLOCKING_RESULTS}.rule_id)) AS failed_rules",
        f"{GREEN} AS green",
    )
    decisions = lake.table("decisions").select("decision_id", "dq_run_id")
    joined = lookup_join(decisions, runs, ["dq_run_id"]).join(
        earliest_snapshots, "decision_id", "left"
    )
    report = joined.selectExpr(
        "decision_id",
        "snapshot_id",
        "verified",
        "embedded_pass",
        "dq_run_id",
        "failed_rules",
        """CASE WHEN snapshot_id IS NULL THEN 'no_snapshot'
                WHEN NOT verified THEN 'not_verified'
                WHEN embedded_pass IS NULL THEN 'no_verdict'
                WHEN NOT embedded_pass THEN 'failed_at_decision'
                WHEN failed_rules IS NULL THEN 'no_run'
                WHEN NOT green THEN 'run_not_green' ELSE 'clean' END AS verdict""",
    )
    return lake.stored(QUALITY_EVIDENCE).replace(report)
