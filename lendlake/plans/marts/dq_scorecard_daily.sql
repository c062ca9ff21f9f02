-- uses: rule_results
WITH findings AS (
    SELECT day, layer, severity, passed, 'rule' AS kind FROM rule_results
    UNION ALL BY NAME
    SELECT executed_at::DATE AS day, unnest(reconciliations, recursive := true), 'recon' AS kind
    FROM dq_runs
    UNION ALL BY NAME
    SELECT executed_at::DATE AS day, unnest(anomalies, recursive := true), 'anomaly' AS kind
    FROM dq_runs
)
SELECT day AS as_of_date, layer,
       count(*) FILTER (kind = 'rule' AND NOT passed AND severity = 'MUST_PASS') AS must_pass_failed,
       count(*) FILTER (kind = 'rule' AND NOT passed AND severity = 'WARN') AS warn_failed,
       count(*) FILTER (kind = 'recon' AND NOT passed) AS reconciliation_failed,
       count(*) FILTER (kind = 'anomaly' AND severity IN ('warn', 'page')) AS anomaly_count
FROM findings GROUP BY ALL
