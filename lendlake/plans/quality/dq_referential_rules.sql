-- uses: fraud_score_ingest
WITH newest AS (
    SELECT object_key, last(sha256(body) ORDER BY received_at, object_id) AS sha256_hex
    FROM bronze_objects GROUP BY object_key
), metrics(rule_id, violations) AS (
    SELECT 'silver_fraud_score_audit_object_linked', count(*)
    FROM fraud_score_ingest JOIN bronze_objects ON object_id = raw_req_object_id
    WHERE object_key NOT IN (SELECT unnest(objects).object_key FROM ingestion_runs)
    UNION ALL SELECT 'gold_snapshot_artifact_count_matches_inputs', count(*)
    FROM (SELECT try_cast(inputs AS JSON) AS doc FROM decision_snapshots
          WHERE coalesce(len(artifacts), 0) = 0)
    WHERE json_type(doc) = 'OBJECT' AND NOT list_has_all(['NULL'], json_type(doc, '$.*'))
    UNION ALL SELECT 'gold_snapshot_references_decision', count(*)
    FROM decision_snapshots ANTI JOIN decisions USING (decision_id)
    UNION ALL SELECT 'gold_snapshot_artifacts_exist', count(DISTINCT snapshot_id)
    FROM (SELECT snapshot_id, unnest(artifacts, recursive := true) FROM decision_snapshots)
    ANTI JOIN newest USING (object_key, sha256_hex)
)
SELECT rule_id, 'MUST_PASS' AS severity, violations::DOUBLE AS metric_value, violations = 0 AS passed
FROM metrics
