-- uses: green_runs
WITH markers AS (
    SELECT layer, last(dq_run_id ORDER BY executed_at, dq_run_id) AS last_green_run_id,
           max(executed_at) AS last_green_at
    FROM (SELECT unnest(['bronze', 'silver', 'gold', 'mart', 'cross_db']) AS layer)
    LEFT JOIN green_runs
        ON publish_layer = layer AND executed_at <= TIMESTAMPTZ '2025-06-30 18:00:00+00'
    GROUP BY layer
)
SELECT *,
       (SELECT count(*) FROM dq_runs
        WHERE publish_layer = layer AND executed_at <= TIMESTAMPTZ '2025-06-30 18:00:00+00'
          AND (last_green_at IS NULL OR executed_at > last_green_at
               OR executed_at = last_green_at AND dq_run_id > last_green_run_id)) AS runs_since,
       (epoch_us(TIMESTAMPTZ '2025-06-30 18:00:00+00') - epoch_us(last_green_at)) / 3.6e9 AS age_hours,
       coalesce(age_hours > 24, true) AS stale
FROM markers
