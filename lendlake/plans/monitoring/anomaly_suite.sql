WITH series(detector_id, method, day, value) AS (
    SELECT 'decision_volume', 'z_score', requested_at::DATE, count(*)::DOUBLE FROM decisions GROUP BY 3
    UNION ALL SELECT source || '_bytes', 'z_score', received_at::DATE, sum(strlen(body))
    FROM bronze_objects WHERE source IN ('aecb', 'internal_profile') GROUP BY 1, 3
    UNION ALL SELECT 'approval_rate', 'mad', requested_at::DATE,
        count(*) FILTER (decision_status = 'approved') / count(*) FROM decisions GROUP BY 3
    UNION ALL SELECT 'aml_deliveries', 'mad', received_at::DATE, count(*)
    FROM bronze_objects WHERE source = 'aml' GROUP BY 3
), newest AS (
    SELECT detector_id, method, count(*) < 29 AS cold_start, min(day) AS window_start,
           max(day) AS window_end, if(cold_start, NULL, arg_max(value, day)) AS observed_value,
           if(cold_start, NULL, list(value ORDER BY day DESC)[2:29]) AS baseline
    FROM series GROUP BY 1, 2
), centered AS (
    SELECT *, if(method = 'mad', list_median(baseline), list_avg(baseline)) AS baseline_value FROM newest
), spreads AS (
    SELECT *, if(method = 'mad',
                 1.4826 * list_median(list_transform(baseline, lambda x: abs(x - baseline_value))),
                 list_stddev_pop(baseline)) AS spread
    FROM centered
)
SELECT detector_id, method, observed_value, baseline_value, observed_value - baseline_value AS deviation,
       if(spread = 0, 0, round(deviation / spread, 6)) AS score,
       CASE WHEN abs(score) >= 6 THEN 'page' WHEN abs(score) >= 3 THEN 'warn' ELSE 'info' END AS severity,
       cold_start, window_start, window_end
FROM spreads
