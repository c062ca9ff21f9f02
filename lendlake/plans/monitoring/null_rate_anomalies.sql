WITH wide AS (
    SELECT requested_at::DATE AS day,
           (count(*) - count(COLUMNS(* EXCLUDE (
               decision_id, product_type, requested_at, decision_status, created_at)))) / count(*)
    FROM decisions GROUP BY 1
), based AS (
    SELECT *, if(count(*) OVER past = 28, list(null_rate) OVER past, NULL) AS baseline
    FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (day)) INTO NAME column_name VALUE null_rate)
    WINDOW past AS (PARTITION BY column_name ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT column_name, day, null_rate, list_avg(baseline) AS baseline_rate,
       if(list_unique(baseline) = 1, 0,
          round((null_rate - baseline_rate) / list_stddev_pop(baseline), 6)) AS score,
       CASE WHEN abs(score) >= 6 THEN 'page' WHEN abs(score) >= 3 THEN 'warn' ELSE 'info' END AS severity
FROM based
