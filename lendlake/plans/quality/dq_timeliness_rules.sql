-- uses: aml_reconcile
WITH today AS (
    SELECT source, hour(started_at + INTERVAL 4 HOUR) AS local_hour FROM ingestion_runs
    WHERE status = 'SUCCEEDED' AND (started_at + INTERVAL 4 HOUR)::DATE = DATE '2025-06-30'
), metrics(rule_id, severity, found) AS (
    SELECT 'silver_aml_reconcile_lag_minutes', 'WARN', count(*)
    FROM aml_webhook_intake JOIN bronze_objects USING (object_id)
    WHERE verdict = 'accepted' AND received_at < TIMESTAMPTZ '2025-06-30 17:50:00+00'
      AND event_id NOT IN (SELECT aml_event_id FROM aml_reconcile)
    UNION ALL SELECT 'silver_internal_profile_daily_snapshot_present', 'MUST_PASS', count(*)
    FROM today WHERE source = 'internal_profile'
    UNION ALL SELECT 'silver_aecb_batch_received_by_sla', 'MUST_PASS', count(*)
    FROM today WHERE source = 'aecb' AND local_hour < 6
)
SELECT rule_id, severity, found::DOUBLE AS metric_value, (found = 0) = (severity = 'WARN') AS passed
FROM metrics
