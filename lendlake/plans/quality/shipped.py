"""Built-in data quality rules, with one job per dimension.

Samples contain surrogate ids. Tables keyed by a national id use the raw object id instead.
"""

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lendlake.defaults import AS_OF, LOCAL_UTC_OFFSET_HOURS
from lendlake.functions.documents import members_at, with_json_object
from lendlake.functions.identifiers import EMIRATES_ID_FORMAT, matches_format
from lendlake.functions.sql import exprs, literal, literals
from lendlake.functions.times import calendar_day, day_of, start_of_day, in_date_range
from lendlake.operators.joins import lookup_join
from lendlake.plans.decisions.caps import NO_BUREAU_POLICY
from lendlake.plans.decisions.evidence import all_snapshots
from lendlake.plans.decisions.replay import check_artifacts
from lendlake.plans.identity.matching import match_known_customers
from lendlake.plans.ingest.bureau import BUREAU
from lendlake.plans.ingest.fraud import FRAUD
from lendlake.plans.ingest.loading import conform_once
from lendlake.plans.ingest.profiles import PROFILES
from lendlake.plans.ingest.screenings import (
    SCREENING_STATUSES,
    SCREENINGS,
    validate_deliveries,
)
from lendlake.plans.monitoring.service_levels import DEADLINE_HOURS
from lendlake.plans.quality.contract_rules import contract_rules
from lendlake.plans.quality.gate import check_rules, publish_by_layer
from lendlake.plans.quality.rules import MUST_PASS, WARN, Metric, Rows, Rule, Violations
from lendlake.sources.lake import Lake


def _input_reader(name: str) -> Rows:
    return partial(Lake.table, name=name)


def _duplicate_key_violations(
    reader: Rows, key_cols: tuple[str, ...], record_id: str
) -> Violations:
    """Build a measure that counts the non-null keys occurring more than once."""

    def count_by_key(lake: Lake) -> DataFrame:
        grouped = reader(lake).dropna(subset=list(key_cols)).groupBy(*key_cols)
        return grouped.agg(
            *exprs("count(*) AS copies", f"min({record_id}) AS first_record")
        )

    return Violations(count_by_key, "copies > 1", "first_record")


def _customer_links(lake: Lake) -> DataFrame:
    return match_known_customers(
        lake.table("identity_observations"), lake.table("known_customers")
    )


def _decisions_with_snapshots(lake: Lake) -> DataFrame:
    count_exprs = exprs(
        "count(*) AS snapshots", "count(supersedes_snapshot_id) AS reassessments"
    )
    snapshot_counts_df = all_snapshots(lake).groupBy("decision_id").agg(*count_exprs)
    return lake.table("decisions").join(snapshot_counts_df, "decision_id", "left")


def _unpromoted_deliveries(received_before: datetime) -> Violations:
    def find_unpromoted_events(lake: Lake) -> DataFrame:
        overdue_df = SCREENINGS.objects(lake).filter(
            f"received_at < {literal(received_before)}"
        )
        accepted_df = (
            validate_deliveries(overdue_df, lake.webhook_secret)
            .filter("verdict = 'accepted'")
            .groupBy(expr("event_id AS aml_event_id"))
            .count()
        )
        promoted_df = SCREENINGS.as_loaded(lake, "aml_event_id")
        return accepted_df.join(promoted_df, "aml_event_id", "left_anti")

    return Violations(find_unpromoted_events, "true", "aml_event_id", weight="count")


def _unaudited_scores(lake: Lake) -> DataFrame:
    requests_df = FRAUD.objects(lake).selectExpr(
        "object_id AS raw_req_object_id", "object_key"
    )
    audited_df = lake.table("ingestion_runs").selectExpr(
        "explode(objects.object_key) AS object_key"
    )
    fraud_calls_df = FRAUD.conformed(lake, "decision_id", "raw_req_object_id")
    scores_df = fraud_calls_df.join(requests_df, "raw_req_object_id", "left")
    return lookup_join(scores_df, audited_df.distinct(), ["object_key"], "left_anti")


def _snapshots_without_artifacts(lake: Lake) -> DataFrame:
    no_artifacts_df = all_snapshots(lake).filter(
        "coalesce(array_size(artifacts), 0) = 0"
    )
    return with_json_object(no_artifacts_df, "inputs", "document").selectExpr(
        "snapshot_id",
        f"exists(map_values({members_at('document')}), v -> NOT is_variant_null(v)) AS has_inputs",
    )


def _orphan_snapshots(lake: Lake) -> DataFrame:
    return all_snapshots(lake).join(lake.table("decisions"), "decision_id", "left_anti")


def _snapshots_with_bad_artifacts(lake: Lake) -> DataFrame:
    checks_df = check_artifacts(all_snapshots(lake), lake.table("bronze_objects"))
    return (
        checks_df.filter("NOT actual_hash <=> expected_hash")
        .select("snapshot_id")
        .distinct()
    )


def _volume_drift(as_of: datetime) -> Metric:
    """Measure the relative deviation of yesterday's decision count from the prior 7-day mean."""
    yesterday = calendar_day(as_of) - timedelta(days=1)

    def count_daily_decisions(lake: Lake) -> DataFrame:
        date_filter = in_date_range(
            "requested_at", yesterday - timedelta(days=7), yesterday
        )
        day_col = expr(f"{day_of('requested_at')} AS day")
        return lake.table("decisions").filter(date_filter).groupBy(day_col).count()

    latest_count = f"coalesce(sum(count) FILTER (WHERE day = {literal(yesterday)}), 0)"
    baseline = f"avg(count) FILTER (WHERE day < {literal(yesterday)})"
    return Metric(
        count_daily_decisions, f"abs({latest_count} - {baseline}) / {baseline}"
    )


_fraud_score_violations = partial(Violations, FRAUD.conformed, record_id="decision_id")
_bureau_report_violations = partial(
    Violations, BUREAU.conformed, record_id="concat(raw_object_id, '#', position)"
)
_screening_violations = partial(
    Violations, SCREENINGS.conformed, record_id="aml_event_id"
)


def _build_rule(
    rule_id: str,
    measure: Violations | Metric,
    severity: str = MUST_PASS,
    passes: tuple[str, float] = ("lte", 0.0),
    layer: str | None = None,
) -> Rule:
    """Build a rule. ``layer`` defaults to the part of ``rule_id`` before the first underscore."""
    op, value = passes
    layer = layer or rule_id.partition("_")[0]
    return Rule(
        rule_id,
        severity,
        layer,
        measure=measure,
        threshold_op=op,
        threshold_value=value,
    )


def _completeness_rules(as_of: datetime) -> list[Rule]:
    in_last_24h = f"report_ts > {literal(as_of - timedelta(hours=24))}"
    return [
        _build_rule(
            "silver_fraud_score_has_response_ts",
            _fraud_score_violations("provider_response_ts IS NULL"),
        ),
        _build_rule(
            "silver_fraud_score_has_score", _fraud_score_violations("score IS NULL")
        ),
        _build_rule(
            "silver_aecb_report_required_fields",
            _bureau_report_violations(
                "emirates_id IS NULL OR bureau_batch_id IS NULL OR report_ts IS NULL"
            ),
        ),
        _build_rule(
            "silver_aecb_null_bureau_score_ratio_24h",
            Metric(
                BUREAU.conformed,
                f"avg(int(bureau_score IS NULL)) FILTER (WHERE {in_last_24h})",
            ),
            WARN,
            passes=("lt", 0.05),
        ),
        _build_rule(
            "silver_aml_screen_required_fields",
            _screening_violations(
                "aml_event_id IS NULL OR screening_ts IS NULL OR status IS NULL"
            ),
        ),
        _build_rule(
            "silver_customer_profile_has_internal_uuid",
            Violations(PROFILES.conformed, "internal_uuid IS NULL", "raw_object_id"),
        ),
    ]


def _uniqueness_rules(_as_of: datetime) -> list[Rule]:
    read_observations = _input_reader("identity_observations")
    return [
        _build_rule(
            "silver_identity_observation_duplicate_source_record",
            _duplicate_key_violations(
                read_observations, ("source", "source_record_id"), "observation_id"
            ),
        ),
        _build_rule(
            "silver_customer_duplicate_emirates_id",
            _duplicate_key_violations(
                _input_reader("known_customers"), ("emirates_id",), "customer_key"
            ),
        ),
        _build_rule(
            "silver_fraud_score_duplicate_decision_id",
            _duplicate_key_violations(FRAUD.conformed, ("decision_id",), "decision_id"),
        ),
        _build_rule(
            "gold_decision_input_snapshot_dup_hash_per_decision",
            _duplicate_key_violations(
                all_snapshots, ("decision_id", "sha256_hex"), "snapshot_id"
            ),
        ),
        _build_rule(
            "warehouse_duplicate_decision_id",
            _duplicate_key_violations(
                _input_reader("warehouse_decisions"), ("decision_id",), "decision_id"
            ),
            layer="cross_db",
        ),
    ]


def _validity_rules(as_of: datetime) -> list[Rule]:
    is_future_dob = f"dob > {literal(calendar_day(as_of))}"
    return [
        _build_rule(
            "silver_aecb_emirates_id_format",
            _bureau_report_violations(
                f"NOT {matches_format('emirates_id', EMIRATES_ID_FORMAT)}"
            ),
        ),
        _build_rule(
            "silver_fraud_score_value_range",
            _fraud_score_violations("score NOT BETWEEN 0 AND 1000"),
        ),
        _build_rule(
            "silver_aml_status_in_enum",
            _screening_violations(f"status NOT IN ({literals(SCREENING_STATUSES)})"),
        ),
        _build_rule(
            "silver_customer_link_confidence_range",
            Violations(
                _customer_links, "confidence NOT BETWEEN 0 AND 1", "observation_id"
            ),
        ),
        _build_rule(
            "gold_decision_requested_amount_positive",
            Violations(
                _input_reader("decisions"), "requested_amount < 0", "decision_id"
            ),
        ),
        _build_rule(
            "silver_identity_observation_dob_not_future",
            Violations(
                _input_reader("identity_observations"), is_future_dob, "observation_id"
            ),
            WARN,
        ),
    ]


def _consistency_rules(as_of: datetime) -> list[Rule]:
    is_overdue = f"""
        decision_status = 'approved' AND policy_code = {literal(NO_BUREAU_POLICY)}
        AND requested_at < {literal(as_of - timedelta(hours=24))}
        AND coalesce(reassessments, 0) = 0"""
    return [
        _build_rule(
            "gold_decision_without_snapshot",
            Violations(_decisions_with_snapshots, "snapshots IS NULL", "decision_id"),
        ),
        _build_rule(
            "gold_degraded_decision_has_reassessment_tracked",
            Violations(_decisions_with_snapshots, is_overdue, "decision_id"),
            WARN,
        ),
        _build_rule(
            "mart_decision_volume_drift_vs_7d",
            _volume_drift(as_of),
            WARN,
            passes=("lt", 0.5),
        ),
    ]


def _timeliness_rules(as_of: datetime) -> list[Rule]:
    today = calendar_day(as_of, LOCAL_UTC_OFFSET_HOURS)
    deadline = start_of_day(today, LOCAL_UTC_OFFSET_HOURS) + timedelta(
        hours=DEADLINE_HOURS["aecb"]
    )

    def read_successful_runs(lake: Lake) -> DataFrame:
        started_today = in_date_range(
            "started_at", today, today, LOCAL_UTC_OFFSET_HOURS
        )
        return lake.table("ingestion_runs").filter(
            f"status = 'SUCCEEDED' AND {started_today}"
        )

    return [
        _build_rule(
            "silver_aml_reconcile_lag_minutes",
            _unpromoted_deliveries(as_of - timedelta(minutes=10)),
            WARN,
        ),
        _build_rule(
            "silver_internal_profile_daily_snapshot_present",
            Metric(read_successful_runs, "count_if(source = 'internal_profile')"),
            passes=("gte", 1.0),
        ),
        _build_rule(
            "silver_aecb_batch_received_by_sla",
            Metric(
                read_successful_runs,
                f"count_if(source = 'aecb' AND started_at < {literal(deadline)})",
            ),
            passes=("gte", 1.0),
        ),
    ]


def _referential_integrity_rules(_as_of: datetime) -> list[Rule]:
    return [
        _build_rule(
            "silver_fraud_score_audit_object_linked",
            Violations(_unaudited_scores, "true", "decision_id"),
        ),
        _build_rule(
            "gold_snapshot_artifact_count_matches_inputs",
            Violations(_snapshots_without_artifacts, "has_inputs", "snapshot_id"),
        ),
        _build_rule(
            "gold_snapshot_references_decision",
            Violations(_orphan_snapshots, "true", "snapshot_id"),
        ),
        _build_rule(
            "gold_snapshot_artifacts_exist",
            Violations(_snapshots_with_bad_artifacts, "true", "snapshot_id"),
        ),
    ]


_RULES_BY_DIMENSION = {
    "completeness": _completeness_rules,
    "uniqueness": _uniqueness_rules,
    "validity": _validity_rules,
    "consistency": _consistency_rules,
    "timeliness": _timeliness_rules,
    "referential": _referential_integrity_rules,
}


def get_builtin_rules(as_of: datetime = AS_OF) -> list[Rule]:
    """Return all built-in rules, with their time windows ending at ``as_of``."""
    return [
        replace(rule, dimension=dimension)
        for dimension, build_rules in _RULES_BY_DIMENSION.items()
        for rule in build_rules(as_of)
    ]


def _check_dimension(lake: Lake, dimension: str, as_of: datetime) -> DataFrame:
    rules = [rule for rule in get_builtin_rules(as_of) if rule.dimension == dimension]
    return check_rules(lake, rules, as_of, scope={"dimension": dimension})


def dq_completeness_rules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Check that the four conformed feeds have the fields required for decisions."""
    return _check_dimension(Lake(spark, input_dir, output_dir), "completeness", as_of)


def dq_uniqueness_rules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count duplicate keys in observations, customers, scores, snapshots and the warehouse copy."""
    return _check_dimension(Lake(spark, input_dir, output_dir), "uniqueness", as_of)


def dq_validity_rules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count values that violate format, range or allowed-value constraints."""
    return _check_dimension(Lake(spark, input_dir, output_dir), "validity", as_of)


def dq_consistency_rules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Check for decisions without snapshots, overdue reassessments and daily volume drift."""
    return _check_dimension(Lake(spark, input_dir, output_dir), "consistency", as_of)


def dq_timeliness_rules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Check screening promotion lag and the arrival of today's profile and bureau batches."""
    return _check_dimension(Lake(spark, input_dir, output_dir), "timeliness", as_of)


def dq_referential_rules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Check references between fraud scores, audit log, snapshots, decisions and raw objects."""
    return _check_dimension(Lake(spark, input_dir, output_dir), "referential", as_of)


def dq_shipped_rules_gate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    publish_layer: str | None = None,
) -> DataFrame:
    """Run the built-in rules and the last day's contract rules, then publish passing layers."""
    lake = Lake(spark, input_dir, output_dir)
    conform_once(lake, FRAUD, SCREENINGS)
    rules = [*get_builtin_rules(as_of), *contract_rules(as_of)]
    return publish_by_layer(lake, rules, as_of, {}, publish_layer)
