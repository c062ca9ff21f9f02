"""Re-exports all jobs. Each takes ``(spark, input_dir, ...)`` and returns a DataFrame."""

from lendlake.plans.decisions.caps import (
    degraded_cap_admission,
    degraded_cap_usage_daily,
)
from lendlake.plans.decisions.eligibility import degraded_eligibility_check
from lendlake.plans.decisions.impact import raw_object_impact
from lendlake.plans.decisions.inputs import (
    decision_input_availability,
    decision_inputs_latest,
)
from lendlake.plans.decisions.policy import (
    decision_policy_audit,
    decision_policy_derive,
    product_adherence,
)
from lendlake.plans.decisions.replay import snapshot_replay_verify
from lendlake.plans.decisions.snapshots import (
    bureau_arrival_reassessment,
    decision_snapshot_write,
    snapshot_chain_heads,
)
from lendlake.plans.decisions.verdicts import (
    decision_quality_evidence,
    decision_time_gate,
)
from lendlake.plans.flow import feeds_to_marts_run
from lendlake.plans.identity.groups import identity_components
from lendlake.plans.identity.keys import (
    identity_keys_normalize,
    identity_observations_build,
)
from lendlake.plans.identity.matching import (
    identity_fuzzy_candidates,
    identity_match_known,
)
from lendlake.plans.identity.merges import (
    customer_merge_closure,
    customer_merge_proposals,
    customer_survivorship_violations,
)
from lendlake.plans.identity.reviews import (
    identity_link_accuracy,
    identity_rule_accuracy,
)
from lendlake.plans.ingest.backfill import silver_backfill
from lendlake.plans.ingest.bureau import bureau_folder_ingest, bureau_xml_ingest
from lendlake.plans.ingest.extract import profile_extract
from lendlake.plans.ingest.fraud import fraud_folder_ingest, fraud_score_ingest
from lendlake.plans.ingest.landing import bronze_landing_manifest
from lendlake.plans.ingest.profiles import (
    profile_export_changes,
    profile_folder_load,
    profile_load,
)
from lendlake.plans.ingest.screenings import aml_reconcile
from lendlake.plans.marts.features import customer_risk_features_latest
from lendlake.plans.marts.portfolio import risk_portfolio_daily
from lendlake.plans.marts.scorecard import dq_scorecard_daily
from lendlake.plans.models.default_risk import default_probability_model
from lendlake.plans.models.fraud_outcomes import (
    fraud_case_outcomes,
    fraud_signal_performance,
)
from lendlake.plans.models.linkage import identity_probabilistic_match
from lendlake.plans.models.outliers import decision_outlier_scores
from lendlake.plans.models.volume_forecast import decision_volume_forecast
from lendlake.plans.monitoring.drift import (
    correlated_drift,
    enum_drift,
    input_distribution_shift,
    model_version_shrinkage,
    schema_drift_keys,
    snapshot_size_p99,
)
from lendlake.plans.monitoring.feed_checks import (
    aml_delivery_sla,
    bureau_file_quality,
    bureau_null_score_spikes,
    fraud_coverage_daily,
    fraud_daily_percentiles,
    profile_snapshot_quality,
)
from lendlake.plans.monitoring.histories import (
    fraud_p99_anomalies,
    null_rate_anomalies,
    rate_mad_history,
    volume_zscore_history,
    weekday_volume_baseline,
)
from lendlake.plans.monitoring.service_levels import (
    feed_arrival_sla,
    ingestion_reliability_daily,
    source_freshness,
)
from lendlake.plans.monitoring.suite import anomaly_suite
from lendlake.plans.provisions.backtest import ecl_pd_backtest
from lendlake.plans.provisions.early_warning import early_warning_limit_actions
from lendlake.plans.provisions.expected_loss import (
    ecl_month_movement,
    ecl_provision_run,
    ecl_scenario_sensitivity,
)
from lendlake.plans.provisions.month_end import ecl_month_end_close
from lendlake.plans.provisions.outcomes import (
    ecl_audit_thread,
    score_band_outcomes,
    vintage_default_curves,
)
from lendlake.plans.provisions.parameters import ecl_parameter_lookup
from lendlake.plans.provisions.significant_increase import ecl_sicr_staging
from lendlake.plans.provisions.staging import (
    ecl_current_stage,
    ecl_stage_proposals,
    ecl_stage_transitions,
)
from lendlake.plans.quality.alerts import dq_run_alerts
from lendlake.plans.quality.contract_rules import dq_contract_rules
from lendlake.plans.quality.daily_release import gold_stamp_and_publish
from lendlake.plans.quality.gate import dq_run_and_publish
from lendlake.plans.quality.history import dq_rule_promotion, dq_rule_targets
from lendlake.plans.quality.markers import publication_markers
from lendlake.plans.quality.publication import (
    decisions_restamp,
    publishable_decisions,
    staged_rows_held,
)
from lendlake.plans.quality.reconciled_gate import reconciled_publish_gate
from lendlake.plans.quality.shipped import (
    dq_completeness_rules,
    dq_consistency_rules,
    dq_referential_rules,
    dq_shipped_rules_gate,
    dq_timeliness_rules,
    dq_uniqueness_rules,
    dq_validity_rules,
)
from lendlake.plans.reconciliation.cross_store import (
    reconcile_cross_store,
    snapshot_replay_sample,
)
from lendlake.plans.reconciliation.marts import mart_warehouse_parity
from lendlake.plans.reconciliation.parity import (
    bronze_audit_parity,
    bronze_silver_row_parity,
    silver_gold_parity,
    warehouse_checksum_parity,
    warehouse_fingerprint_parity,
)
from lendlake.plans.reconciliation.snapshot_inputs import snapshot_input_parity
from lendlake.plans.schemas.dry_run import schema_change_dry_run
from lendlake.plans.schemas.registry import (
    schema_version_retirement,
    schema_versions_observed,
)
from lendlake.plans.schemas.validation import (
    payload_contract_violations,
    row_contract_validation,
    snapshot_contract_violations,
)
from lendlake.plans.warehouse.erasure import profile_erasure
from lendlake.plans.warehouse.export import warehouse_export_merge
from lendlake.plans.warehouse.residue import erasure_residue_audit
from lendlake.plans.warehouse.retention import decision_retention_archive
from lendlake.streaming.pairing import stream_bureau_arrivals, stream_fraud_pairing
from lendlake.streaming.volume import stream_feed_volume
from lendlake.streaming.webhooks import (
    aml_webhook_intake,
    stream_aml_dedupe,
    stream_aml_reconcile,
    stream_promotion_lag,
)

__all__ = [
    "aml_delivery_sla",
    "aml_reconcile",
    "aml_webhook_intake",
    "anomaly_suite",
    "bronze_audit_parity",
    "bronze_landing_manifest",
    "bronze_silver_row_parity",
    "bureau_arrival_reassessment",
    "bureau_file_quality",
    "bureau_folder_ingest",
    "bureau_null_score_spikes",
    "bureau_xml_ingest",
    "correlated_drift",
    "customer_merge_closure",
    "customer_merge_proposals",
    "customer_risk_features_latest",
    "customer_survivorship_violations",
    "decision_input_availability",
    "decision_inputs_latest",
    "decision_outlier_scores",
    "decision_policy_audit",
    "decision_policy_derive",
    "decision_quality_evidence",
    "decision_retention_archive",
    "decision_snapshot_write",
    "decision_time_gate",
    "decision_volume_forecast",
    "decisions_restamp",
    "default_probability_model",
    "degraded_cap_admission",
    "degraded_cap_usage_daily",
    "degraded_eligibility_check",
    "dq_completeness_rules",
    "dq_consistency_rules",
    "dq_contract_rules",
    "dq_referential_rules",
    "dq_rule_promotion",
    "dq_rule_targets",
    "dq_run_alerts",
    "dq_run_and_publish",
    "dq_scorecard_daily",
    "dq_shipped_rules_gate",
    "dq_timeliness_rules",
    "dq_uniqueness_rules",
    "dq_validity_rules",
    "early_warning_limit_actions",
    "ecl_audit_thread",
    "ecl_current_stage",
    "ecl_month_end_close",
    "ecl_month_movement",
    "ecl_parameter_lookup",
    "ecl_pd_backtest",
    "ecl_provision_run",
    "ecl_scenario_sensitivity",
    "ecl_sicr_staging",
    "ecl_stage_proposals",
    "ecl_stage_transitions",
    "enum_drift",
    "erasure_residue_audit",
    "feed_arrival_sla",
    "feeds_to_marts_run",
    "fraud_case_outcomes",
    "fraud_coverage_daily",
    "fraud_daily_percentiles",
    "fraud_folder_ingest",
    "fraud_p99_anomalies",
    "fraud_score_ingest",
    "fraud_signal_performance",
    "gold_stamp_and_publish",
    "identity_components",
    "identity_fuzzy_candidates",
    "identity_keys_normalize",
    "identity_link_accuracy",
    "identity_match_known",
    "identity_observations_build",
    "identity_probabilistic_match",
    "identity_rule_accuracy",
    "ingestion_reliability_daily",
    "input_distribution_shift",
    "mart_warehouse_parity",
    "model_version_shrinkage",
    "null_rate_anomalies",
    "payload_contract_violations",
    "product_adherence",
    "profile_erasure",
    "profile_export_changes",
    "profile_extract",
    "profile_folder_load",
    "profile_load",
    "profile_snapshot_quality",
    "publication_markers",
    "publishable_decisions",
    "rate_mad_history",
    "raw_object_impact",
    "reconcile_cross_store",
    "reconciled_publish_gate",
    "risk_portfolio_daily",
    "row_contract_validation",
    "schema_change_dry_run",
    "schema_drift_keys",
    "schema_version_retirement",
    "schema_versions_observed",
    "score_band_outcomes",
    "silver_backfill",
    "silver_gold_parity",
    "snapshot_chain_heads",
    "snapshot_contract_violations",
    "snapshot_input_parity",
    "snapshot_replay_sample",
    "snapshot_replay_verify",
    "snapshot_size_p99",
    "source_freshness",
    "staged_rows_held",
    "stream_aml_dedupe",
    "stream_aml_reconcile",
    "stream_bureau_arrivals",
    "stream_feed_volume",
    "stream_fraud_pairing",
    "stream_promotion_lag",
    "vintage_default_curves",
    "volume_zscore_history",
    "warehouse_checksum_parity",
    "warehouse_export_merge",
    "warehouse_fingerprint_parity",
    "weekday_volume_baseline",
]
