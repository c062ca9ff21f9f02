WITH week AS (
    SELECT count(*) / nullif(count(DISTINCT requested_at::DATE), 0) AS mean FROM decisions
    WHERE requested_at::DATE BETWEEN DATE '2025-06-22' AND DATE '2025-06-28'
), metrics(rule_id, severity, metric_value) AS (
    SELECT 'mart_decision_volume_drift_vs_7d', 'WARN', coalesce(abs(
        (SELECT count(*) FROM decisions WHERE requested_at::DATE = DATE '2025-06-29') - mean) / mean, 0)
    FROM week
    UNION ALL SELECT 'gold_decision_without_snapshot', 'MUST_PASS', count(*)
    FROM decisions ANTI JOIN decision_snapshots USING (decision_id)
    UNION ALL SELECT 'gold_degraded_decision_has_reassessment_tracked', 'WARN', count(*)
    FROM decisions
    ANTI JOIN (SELECT * FROM decision_snapshots WHERE supersedes_snapshot_id IS NOT NULL)
        USING (decision_id)
    WHERE decision_status = 'approved' AND policy_code = 'degraded_no_bureau'
      AND requested_at < TIMESTAMPTZ '2025-06-29 18:00:00+00'
)
SELECT *, metric_value < 0.5 AS passed FROM metrics
