"""Explicit input table schemas. Schema inference is not used, so a type change fails the read."""

MONEY = "decimal(18,2)"
RATE = "decimal(9,6)"

INPUT_SCHEMAS = {
    "bronze_objects": """
        object_id bigint, source string, object_key string, external_id string,
        received_at timestamp, schema_source string, schema_version string, provider_name string,
        signature string, body string""",
    "ingestion_runs": """
        run_id string, source string, started_at timestamp, ended_at timestamp, status string,
        trigger_type string, parser_version string, notes string,
        objects array<struct<object_key string, created_at timestamp>>""",
    "source_profiles": """
        internal_uuid string, full_name string, dob date, phone_e164 string, email_norm string,
        emirates_id string, kyc_status string, created_at timestamp, updated_at timestamp,
        erasure_requested_at timestamp""",
    "known_customers": """
        customer_key string, created_at timestamp, emirates_id string, internal_uuid string,
        phone_e164 string, email_norm string, full_name_norm string, dob date,
        merges array<struct<
            to_customer_key string, reason string, decided_by string, decided_at timestamp>>""",
    "identity_observations": """
        observation_id bigint, source string, source_record_id string, emirates_id string,
        internal_uuid string, phone string, email string, full_name string, dob date,
        observed_at timestamp""",
    "identity_reviews": """
        review_id bigint, observation_id bigint, reviewed_at timestamp, reviewer string,
        customer_keys array<string>""",
    "fraud_findings": """
        finding_id bigint, decision_id string, recorded_at timestamp, outcome string,
        channel string""",
    "decisions": f"""
        decision_id string, product_type string, product_id string, requested_amount {MONEY},
        currency string, requested_at timestamp, decisioned_at timestamp, decision_status string,
        decision_policy string, policy_code string, customer_key string, sharia_contract string,
        profit_rate_bps int, disclosures_version string, dq_run_id string, created_at timestamp""",
    "warehouse_decisions": f"""
        decision_id string, product_type string, requested_amount {MONEY}, requested_at timestamp,
        decision_status string, customer_key string, loaded_at timestamp""",
    "decision_snapshots": """
        snapshot_id string, decision_id string, snapshot_ts timestamp, customer_key string,
        schema_version string, identity_summary string, inputs string, dq_summary string,
        model_rule_version string, supersedes_snapshot_id string, sha256_hex string,
        artifacts array<struct<source string, object_key string, sha256_hex string>>""",
    "dq_runs": """
        dq_run_id string, executed_at timestamp, run_scope string, status string,
        publish_layer string,
        results array<struct<
            rule_id string, severity string, layer string, passed boolean, violation_count bigint>>,
        reconciliations array<struct<name string, layer string, passed boolean>>,
        anomalies array<struct<detector_id string, layer string, severity string>>""",
    "credit_accounts": f"""
        account_id string, customer_key string, decision_id string, product_id string,
        origination_date date, original_amount_aed {MONEY}, currency string, term_months int,
        status string,
        segments array<struct<segment_id string, effective_from date, effective_to date>>,
        stage_events array<struct<
            stage_event_id bigint, as_of_date date, new_stage string, reason_code string,
            decided_by string>>""",
    "exposures": f"""
        exposure_id bigint, account_id string, as_of_date date, outstanding_principal {MONEY},
        accrued_profit {MONEY}, undrawn_commitment {MONEY}, ccf {RATE}, days_past_due int,
        created_at timestamp""",
    "reference_entries": f"""
        entry_id bigint, kind string, effective_from date, effective_to date,
        product struct<
            product_id string, product_type string, sharia_contract string, profit_rate_bps int,
            max_tenor_months int, max_exposure_aed {MONEY}, bureau_fresh_days int,
            late_fee_treatment string, charity_account_ref string, board_approval_ref string>,
        cap struct<
            product_id string, policy_code string, daily_count_cap int,
            daily_exposure_cap_aed {MONEY}, per_decision_max_aed {MONEY}>,
        pd struct<
            segment_id string, stage string, horizon_months int, basis string, pd_value {RATE}>,
        lgd struct<segment_id string, basis string, lgd_value {RATE}>,
        macro_scenario struct<scenario_id string, weight {RATE}>,
        macro_overlay struct<
            scenario_id string, segment_id string, pd_multiplier {RATE}, lgd_multiplier {RATE}>,
        feed_schema struct<source string, version string, status string, json_schema string>,
        dq_rule struct<
            rule_id string, severity string, layer string, dimension string, sql_check string,
            sql_metric string, threshold_op string, threshold_value double, enabled boolean>""",
}
