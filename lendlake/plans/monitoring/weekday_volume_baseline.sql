WITH daily AS (
    SELECT source, received_at::DATE AS day, isodow(received_at::DATE)::INT AS weekday,
           count(*) AS observed
    FROM bronze_objects GROUP BY ALL
), based AS (
    SELECT *, if(count(*) OVER past = 4, list(observed) OVER past, NULL) AS baseline FROM daily
    WINDOW past AS (PARTITION BY source, weekday ORDER BY day ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)
SELECT source, day, weekday, observed, list_avg(baseline) AS baseline_mean,
       if(list_unique(baseline) = 1, 0,
          round((observed - baseline_mean) / list_stddev_pop(baseline), 6)) AS score,
       CASE WHEN abs(score) >= 6 THEN 'page' WHEN abs(score) >= 3 THEN 'warn' ELSE 'info' END AS severity
FROM based
