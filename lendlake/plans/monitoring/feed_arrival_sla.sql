WITH runs AS (
    SELECT *, (started_at + INTERVAL 4 HOUR)::DATE AS local_day FROM ingestion_runs
    WHERE source IN ('aecb', 'internal_profile')
), calendar AS (
    SELECT source, unnest(generate_series(
        greatest(min(local_day), DATE '2025-01-01'), DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS local_day
    FROM runs GROUP BY source
)
SELECT source, local_day, count(run_id) AS successes, min(started_at) AS first_success_at,
       CASE WHEN first_success_at IS NULL THEN 'missing'
            WHEN hour(first_success_at + INTERVAL 4 HOUR) < if(source = 'aecb', 6, 2) THEN 'on_time'
            ELSE 'late' END AS standing
FROM calendar
LEFT JOIN (SELECT * FROM runs WHERE status = 'SUCCEEDED' AND trigger_type IS DISTINCT FROM 'backfill')
    USING (source, local_day)
GROUP BY 1, 2
