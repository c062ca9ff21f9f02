WITH daily AS (
    SELECT product_type, requested_at::DATE AS day, count(*) AS observed FROM decisions GROUP BY ALL
), based AS (
    SELECT *, if(count(*) OVER past = 28, avg(observed) OVER past, NULL) AS baseline_mean,
           if(count(*) OVER past = 28, stddev_pop(observed) OVER past, NULL) AS baseline_sd
    FROM daily
    WINDOW past AS (PARTITION BY product_type ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, if(baseline_sd < 1e-9, 0, round((observed - baseline_mean) / baseline_sd, 6)) AS score,
       CASE WHEN abs(score) >= 6 THEN 'page' WHEN abs(score) >= 3 THEN 'warn' ELSE 'info' END AS severity
FROM based
