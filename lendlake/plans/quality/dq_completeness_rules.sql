-- uses: fraud_score_ingest, bureau_xml_ingest, aml_reconcile, profile_load
WITH metrics(rule_id, severity, metric_value) AS (
    SELECT 'silver_aecb_null_bureau_score_ratio_24h', 'WARN',
           coalesce(1 - count(bureau_score) / nullif(count(*), 0), 0)
    FROM bureau_xml_ingest WHERE report_ts > TIMESTAMPTZ '2025-06-29 18:00:00+00'
    UNION ALL SELECT 'silver_fraud_score_has_response_ts', 'MUST_PASS',
        count(*) - count(provider_response_ts) FROM fraud_score_ingest
    UNION ALL SELECT 'silver_fraud_score_has_score', 'MUST_PASS',
        count(*) - count(score) FROM fraud_score_ingest
    UNION ALL SELECT 'silver_aecb_report_required_fields', 'MUST_PASS',
        count(*) - count(emirates_id || bureau_batch_id || report_ts) FROM bureau_xml_ingest
    UNION ALL SELECT 'silver_aml_screen_required_fields', 'MUST_PASS',
        count(*) - count(aml_event_id || screening_ts || status) FROM aml_reconcile
    UNION ALL SELECT 'silver_customer_profile_has_internal_uuid', 'MUST_PASS',
        count(*) - count(internal_uuid) FROM profile_load
)
SELECT *, if(severity = 'WARN', metric_value < 0.05, metric_value = 0) AS passed FROM metrics
