-- uses: fraud_score_ingest
WITH metrics(rule_id, repeated) AS (
    SELECT 'silver_identity_observation_duplicate_source_record', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM identity_observations GROUP BY source, source_record_id)
    UNION ALL SELECT 'silver_customer_duplicate_emirates_id', count(*) FILTER (n > 1)
    FROM (SELECT count(emirates_id) AS n FROM known_customers GROUP BY emirates_id)
    UNION ALL SELECT 'silver_fraud_score_duplicate_decision_id', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM fraud_score_ingest GROUP BY decision_id)
    UNION ALL SELECT 'gold_decision_input_snapshot_dup_hash_per_decision', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM decision_snapshots GROUP BY decision_id, sha256_hex)
    UNION ALL SELECT 'warehouse_duplicate_decision_id', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM warehouse_decisions GROUP BY decision_id)
)
SELECT rule_id, 'MUST_PASS' AS severity, repeated::DOUBLE AS metric_value, repeated = 0 AS passed
FROM metrics
