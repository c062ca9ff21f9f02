WITH ended AS (
    SELECT *, lag(status) OVER (PARTITION BY source ORDER BY started_at, run_id) AS status_before
    FROM ingestion_runs WHERE status <> 'STARTED' AND trigger_type IS DISTINCT FROM 'backfill'
)
SELECT source, started_at::DATE AS day, count(*) AS runs,
       avg((status = 'SUCCEEDED')::INT) AS success_rate, success_rate >= 0.995 AS on_target,
       count(*) FILTER (status = 'FAILED' AND status_before = 'FAILED') AS repeat_failures
FROM ended GROUP BY 1, 2
