WITH runs AS (
    SELECT *, if(status = 'SUCCEEDED' AND ended_at <= TIMESTAMPTZ '2025-06-30 18:00:00+00', ended_at, NULL)
                  AS success_at
    FROM ingestion_runs
    WHERE started_at <= TIMESTAMPTZ '2025-06-30 18:00:00+00' AND trigger_type IS DISTINCT FROM 'backfill'
), gaps AS (
    SELECT *, epoch_us(success_at)
              - epoch_us(lag(success_at) OVER (PARTITION BY source ORDER BY success_at)) AS gap
    FROM runs
)
SELECT source, max(success_at) AS last_success_at,
       (epoch_us(TIMESTAMPTZ '2025-06-30 18:00:00+00') - epoch_us(max(success_at))) / 6e7 AS age_minutes,
       max(gap) / 6e7 AS longest_gap_minutes, count(*) FILTER (status = 'FAILED') AS failed_runs,
       count(*) FILTER (status = 'STARTED') AS open_runs
FROM gaps GROUP BY source
