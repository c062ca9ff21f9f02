"""Capture decision inputs in immutable, hashed snapshots and track their version history."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lendlake.defaults import AS_OF
from lendlake.functions.documents import to_json_text
from lendlake.functions.hashing import derived_uuid
from lendlake.functions.sql import exprs, labels_where, literal, literals, struct_of
from lendlake.operators.chains import resolve_roots
from lendlake.operators.joins import prefilter
from lendlake.plans.decisions.caps import NO_BUREAU_POLICY
from lendlake.plans.decisions.evidence import (
    SNAPSHOT_ORDER,
    SNAPSHOTS,
    all_snapshots,
    with_payload,
)
from lendlake.plans.decisions.inputs import with_latest_inputs, with_product
from lendlake.plans.ingest.bureau import flags_as_map
from lendlake.plans.ingest.screenings import SCREENING_STATUSES
from lendlake.plans.quality.runs import RUNS
from lendlake.sources.derived import Derivation, append_and_derive
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec

SCHEMA_VERSION = "1.0"
MODEL_RULE_VERSION = "ruleset-1"

ARTIFACTS = TableSpec("gold/snapshot_artifacts", key=("snapshot_id", "source"))
REASSESSMENTS = TableSpec("gold/reassessments", key=("decision_id",))
# These runs grow with the number of decisions, so they are stored apart from layer publish runs.
DECISION_RUNS = TableSpec("quality/decision_runs", RUNS.key, columns=RUNS.columns)

_REASSESSMENT_TYPE = """struct<bureau_batch_id string, bureau_score int, new_policy_code string,
                               outcome string>"""

# Maps each key in a snapshot's inputs to its source column and struct fields.
_INPUT_SPECS = {
    "aecb": (
        "report",
        f"""report.bureau_batch_id, report.bureau_score, report.report_ts,
            {flags_as_map("report.delinquency_flags")} AS delinquency_flags""",
    ),
    "aml": (
        "screening",
        """screening.aml_event_id, screening.status, screening.screening_ts,
           parse_json(screening.match_details) AS match_details""",
    ),
    "fraud": (
        "fraud",
        """fraud.provider_name, fraud.score, fraud.risk_band, fraud.reason_codes,
           fraud.provider_response_ts""",
    ),
    "internal_profile": (
        "profile",
        "profile.internal_uuid, profile.kyc_status, profile.effective_ts AS updated_at",
    ),
}

# Must-pass rules for a decision's inputs, mapped to their failure conditions.
FRAUD_SCORE_RULES = {
    "silver_fraud_score_has_score": "fraud IS NOT NULL AND fraud.score IS NULL",
    "silver_fraud_score_value_range": "fraud.score NOT BETWEEN 0 AND 1000",
}
INPUT_RULES = {
    "silver_aecb_report_required_fields": "report IS NOT NULL AND report.report_ts IS NULL",
    "silver_aml_status_in_enum": f"screening.status NOT IN ({literals(SCREENING_STATUSES)})",
    **FRAUD_SCORE_RULES,
}


def as_initial_snapshot(decisions: DataFrame, trigger: str) -> DataFrame:
    """Add the columns that ``freeze`` needs to build snapshots with no predecessor."""
    return decisions.selectExpr(
        "*",
        f"{literal(trigger)} AS occasion",
        "string(NULL) AS supersedes_snapshot_id",
        f"CAST(NULL AS {_REASSESSMENT_TYPE}) AS reassessment",
    )


def freeze(
    decisions: DataFrame,
    objects: DataFrame,
    as_of: datetime,
    model_rule_version: str,
    rules: Mapping[str, str] = INPUT_RULES,
) -> DataFrame:
    """Build one hashed snapshot per decision, with references to its raw source objects.

    ``decisions`` must include the latest inputs, ``occasion``, ``supersedes_snapshot_id`` and
    ``reassessment``. The hash covers the ``rules`` checked, their results and the quality run ID.
    """
    inputs = struct_of(
        f"IF({column} IS NULL, NULL, struct({fields})) AS {key}"
        for key, (column, fields) in _INPUT_SPECS.items()
    )
    input_sources = labels_where(
        {key: f"{column} IS NOT NULL" for key, (column, _) in _INPUT_SPECS.items()}
    )
    uuid_seed = "concat(occasion, ':', decision_id)"
    checked = decisions.drop("dq_run_id").selectExpr(
        "*",
        f"{derived_uuid('quality-run', uuid_seed)} AS dq_run_id",
        f"array({literals(sorted(rules))}) AS rule_ids_checked",
        f"{labels_where(dict(sorted(rules.items())))} AS failures",
    )
    dq_columns = ("dq_run_id", "rule_ids_checked", "failures")
    unhashed = materialize(
        checked.selectExpr(
            f"{derived_uuid('snapshot', uuid_seed)} AS snapshot_id",
            "decision_id",
            f"{literal(as_of)} AS snapshot_ts",
            "customer_key",
            f"{literal(SCHEMA_VERSION)} AS schema_version",
            "to_json(struct(customer_known IS TRUE AS customer_known)) AS identity_summary",
            f"{to_json_text(inputs)} AS inputs",
            f"to_json({struct_of([*dq_columns, 'size(failures) = 0 AS must_pass'])}) AS dq_summary",
            f"{literal(model_rule_version)} AS model_rule_version",
            "supersedes_snapshot_id",
            "occasion",
            "reassessment",
            *dq_columns,
            f"{input_sources} AS input_sources",
            """sort_array(array_compact(array(
                   fraud.raw_req_object_id, fraud.raw_res_object_id, report.raw_object_id,
                   screening.raw_object_id, profile.raw_object_id))) AS artifact_object_ids""",
        )
    )
    object_refs = unhashed.selectExpr(
        "snapshot_id", "explode(artifact_object_ids) AS object_id"
    )
    object_metadata = prefilter(objects, object_refs, "object_id").selectExpr(
        "object_id",
        "struct(source, object_key, sha2(body, 256) AS sha256_hex) AS artifact",
    )
    artifacts = (
        object_refs.join(object_metadata, "object_id")
        .groupBy("snapshot_id")
        .agg(expr("sort_array(collect_list(artifact)) AS artifacts"))
    )
    return with_payload(unhashed.join(artifacts, "snapshot_id", "left")).selectExpr(
        "* EXCEPT (artifacts)",
        "sha2(payload, 256) AS sha256_hex",
        "coalesce(artifacts, array()) AS artifacts",
    )


def decision_runs(snapshots: DataFrame) -> DataFrame:
    """Build each snapshot's quality run record, scoped to its decision, with a result per rule."""
    return snapshots.selectExpr(
        "dq_run_id",
        "snapshot_ts AS executed_at",
        "to_json(struct(decision_id)) AS run_scope",
        "'succeeded' AS status",
        """transform(rule_ids_checked, rule -> struct(
               rule AS rule_id, 'MUST_PASS' AS severity, substring_index(rule, '_', 1) AS layer,
               NOT array_contains(failures, rule) AS passed,
               bigint(array_contains(failures, rule)) AS violation_count)) AS results""",
    )


def store_snapshots(
    lake: Lake,
    snapshots: DataFrame,
    derivations: Mapping[TableSpec, Derivation] | None = None,
) -> DataFrame:
    """Append snapshots, update the derived tables and return all stored snapshots.

    The derived tables are artifacts, quality runs and any in ``derivations``. Snapshot rows
    contain everything those tables need, so they can always be backfilled.
    """
    defaults = {
        ARTIFACTS: lambda df: df.selectExpr("snapshot_id", "inline(artifacts)"),
        DECISION_RUNS: decision_runs,
    }
    return append_and_derive(
        lake, SNAPSHOTS, snapshots, {**defaults, **(derivations or {})}
    )


def decision_snapshot_write(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    model_rule_version: str = MODEL_RULE_VERSION,
) -> DataFrame:
    """Write an input snapshot for each decision that has none yet, for auditors to replay."""
    lake = Lake(spark, input_dir, output_dir)
    snapshotted_ids = all_snapshots(lake).select("decision_id").distinct()
    pending = lake.table("decisions").join(snapshotted_ids, "decision_id", "left_anti")
    decisions = as_initial_snapshot(
        with_latest_inputs(pending, lake, as_evidence=True), "decided"
    )
    snapshots = freeze(
        decisions, lake.table("bronze_objects"), as_of, model_rule_version
    )
    return (
        store_snapshots(lake, snapshots)
        .filter("occasion = 'decided'")
        .selectExpr(
            "decision_id",
            "snapshot_id",
            "customer_key",
            "input_sources",
            "artifact_object_ids",
            "payload",
            "sha256_hex",
        )
    )


def _awaiting_reassessment(lake: Lake) -> DataFrame:
    """Return no-bureau approvals not yet reassessed, with their ``latest_snapshot_id``."""
    approvals = lake.table("decisions").filter(
        f"decision_status = 'approved' AND policy_code = {literal(NO_BUREAU_POLICY)}"
    )
    if (snapshot_table := lake.stored(SNAPSHOTS)).exists():
        reassessed = snapshot_table.read().filter("reassessment IS NOT NULL")
        approvals = approvals.join(reassessed, "decision_id", "left_anti")
    history = (
        all_snapshots(lake)
        .groupBy("decision_id")
        .agg(
            *exprs(
                f"max({struct_of(SNAPSHOT_ORDER)}).snapshot_id AS latest_snapshot_id",
                "count(supersedes_snapshot_id) > 0 AS superseded",
            )
        )
    )
    return approvals.join(history, "decision_id", "left").filter(
        "superseded IS NOT TRUE"
    )


def bureau_arrival_reassessment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    model_rule_version: str = MODEL_RULE_VERSION,
) -> DataFrame:
    """Reassess no-bureau approvals whose bureau report has since arrived, at most once each.

    The decision and its earlier snapshots are not modified. The outcome is written with a
    superseding snapshot, and the reassessment table is derived from those snapshots.
    """
    lake = Lake(spark, input_dir, output_dir)
    enriched = with_latest_inputs(_awaiting_reassessment(lake), lake, as_evidence=True)
    reassessable = enriched.filter("report.report_ts > requested_at")
    reassessed = with_product(reassessable, lake.catalogue).selectExpr(
        "*",
        "'aecb_arrived' AS occasion",
        "latest_snapshot_id AS supersedes_snapshot_id",
        """struct(
               report.bureau_batch_id,
               report.bureau_score,
               CASE WHEN screening IS NULL THEN 'blocked'
                    WHEN fraud IS NULL THEN 'manual_review'
                    ELSE 'full_inputs' END AS new_policy_code,
               CASE WHEN screening IS NULL THEN 'blocked'
                    WHEN fraud IS NULL THEN 'escalated'
                    WHEN requested_amount > product.max_exposure_aed THEN 'limit_reduced'
                    ELSE 'reaffirmed' END AS outcome) AS reassessment""",
    )
    snapshots = freeze(
        reassessed, lake.table("bronze_objects"), as_of, model_rule_version
    )
    store_snapshots(lake, snapshots, {REASSESSMENTS: _extract_reassessments})
    return lake.stored(REASSESSMENTS).read()


def _extract_reassessments(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter("reassessment IS NOT NULL").selectExpr(
        "decision_id",
        "reassessment.*",
        "supersedes_snapshot_id",
        "occasion AS triggered_by",
    )


def snapshot_chain_heads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each snapshot's chain root, its depth and whether it is current for its decision.

    A head is a snapshot that has not been superseded; a decision's latest head is current.
    """
    snapshots = all_snapshots(Lake(spark, input_dir, output_dir)).selectExpr(
        "snapshot_id AS node",
        "supersedes_snapshot_id AS parent",
        "decision_id",
        "snapshot_ts",
    )
    edges = materialize(
        snapshots.select("node", "parent").join(
            snapshots.selectExpr("node AS parent"), "parent", "left_semi"
        )
    )
    parents = edges.selectExpr("parent AS node", "true AS superseded").distinct()
    flagged = snapshots.join(parents, "node", "left")
    current = (
        flagged.filter("superseded IS NULL")
        .groupBy("decision_id")
        .agg(expr("max(struct(snapshot_ts, node)).node AS node"))
        .selectExpr("node", "true AS is_current")
    )
    resolved = flagged.join(resolve_roots(edges), "node", "left").join(
        current, "node", "left"
    )
    return resolved.selectExpr(
        "node AS snapshot_id",
        "decision_id",
        "IF(cyclic IS NULL, node, root) AS root_snapshot_id",
        "IF(cyclic IS NULL, 0, hops) AS depth",
        "superseded IS NULL AS is_head",
        "is_current IS TRUE AS is_current",
    )
