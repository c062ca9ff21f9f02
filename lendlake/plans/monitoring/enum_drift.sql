-- uses: aml_reconcile, fraud_score_ingest, profile_load
WITH seen(field, value, registered) AS (
    SELECT 'aml_status', status, ['clear', 'potential_match', 'match', 'error', 'in_progress']
    FROM aml_reconcile
    UNION ALL SELECT 'risk_band', risk_band, ['low', 'medium', 'high', 'block'] FROM fraud_score_ingest
    UNION ALL SELECT 'reason_code', unnest(reason_codes),
        ['NEW_DEVICE', 'FAST_REPEAT', 'FAR_FROM_HOME', 'YOUNG_MAILBOX', 'SIM_CHANGED', 'ODD_HOUR']
    FROM fraud_score_ingest
    UNION ALL SELECT 'kyc_status', kyc_status, ['pending', 'verified', 'rejected'] FROM profile_load
)
SELECT field, value, count(*) AS occurrences, count(*) / sum(count(*)) OVER (PARTITION BY field) AS share,
       NOT list_contains(registered, value) AS drifted, if(drifted, 'unknown', value) AS mapped_to
FROM seen WHERE value IS NOT NULL GROUP BY field, value, registered
