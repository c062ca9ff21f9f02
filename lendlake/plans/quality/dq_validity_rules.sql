-- uses: bureau_xml_ingest, fraud_score_ingest, aml_reconcile, identity_match_known
WITH metrics(rule_id, severity, violations) AS (
    SELECT 'silver_aecb_emirates_id_format', 'MUST_PASS',
        count(*) FILTER (NOT regexp_full_match(emirates_id, '\d{3}-\d{4}-\d{7}-\d'))
    FROM bureau_xml_ingest
    UNION ALL SELECT 'silver_fraud_score_value_range', 'MUST_PASS',
        count(*) FILTER (score NOT BETWEEN 0 AND 1000) FROM fraud_score_ingest
    UNION ALL SELECT 'silver_aml_status_in_enum', 'MUST_PASS',
        count(*) FILTER (status NOT IN ('clear', 'potential_match', 'match', 'error', 'in_progress'))
    FROM aml_reconcile
    UNION ALL SELECT 'silver_customer_link_confidence_range', 'MUST_PASS',
        count(*) FILTER (confidence NOT BETWEEN 0 AND 1) FROM identity_match_known
    UNION ALL SELECT 'gold_decision_requested_amount_positive', 'MUST_PASS',
        count(*) FILTER (requested_amount < 0) FROM decisions
    UNION ALL SELECT 'silver_identity_observation_dob_not_future', 'WARN',
        count(*) FILTER (dob > DATE '2025-06-30') FROM identity_observations
)
SELECT rule_id, severity, violations::DOUBLE AS metric_value, violations = 0 AS passed FROM metrics
