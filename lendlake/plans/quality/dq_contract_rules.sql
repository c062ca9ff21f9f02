-- uses: payload_contract_violations, bureau_file_quality, profile_snapshot_quality, fraud_score_ingest, snapshot_replay_verify
WITH objects AS (
    SELECT * FROM bronze_objects
    WHERE epoch(TIMESTAMPTZ '2025-06-30 18:00:00+00' - received_at) BETWEEN 0 AND 86400
), requests AS (
    SELECT * FROM decisions
    WHERE epoch(TIMESTAMPTZ '2025-06-30 18:00:00+00' - requested_at) BETWEEN 0 AND 86400
), metrics(rule_id, violations) AS (
    SELECT 'bronze_payload_conforms_to_schema', count(*)
    FROM objects SEMI JOIN payload_contract_violations USING (object_id)
    UNION ALL SELECT 'silver_aecb_batch_id_present', count(*) FILTER (readable AND NOT has_batch_id)
    FROM objects JOIN bureau_file_quality USING (object_id)
    UNION ALL SELECT 'silver_aecb_file_parse_success', count(*) FILTER (NOT readable OR parse_rate < 0.999)
    FROM objects JOIN bureau_file_quality USING (object_id)
    UNION ALL SELECT 'silver_internal_profile_export_valid', count(*) FROM profile_snapshot_quality
    WHERE NOT must_pass
      AND snapshot_date::VARCHAR IN (SELECT external_id FROM objects WHERE source = 'internal_profile')
    UNION ALL SELECT 'gold_approved_decision_has_fraud_score', count(*)
    FROM requests ANTI JOIN fraud_score_ingest USING (decision_id) WHERE decision_status = 'approved'
    UNION ALL SELECT 'gold_decision_duplicate_id', count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM requests GROUP BY decision_id)
    UNION ALL SELECT 'gold_snapshot_hash_matches_canonical_json', count(*) FILTER (NOT hash_matches)
    FROM snapshot_replay_verify JOIN decision_snapshots USING (snapshot_id)
    WHERE epoch(TIMESTAMPTZ '2025-06-30 18:00:00+00' - snapshot_ts) BETWEEN 0 AND 86400
)
SELECT rule_id, 'MUST_PASS' AS severity, violations::DOUBLE AS metric_value, violations = 0 AS passed
FROM metrics
