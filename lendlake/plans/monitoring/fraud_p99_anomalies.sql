-- uses: fraud_score_ingest
WITH daily AS (
    SELECT provider_request_ts::DATE AS day, count(*) AS scores,
           list_sort(list(score))[(99 * count(*) + 99) // 100] AS score_p99
    FROM fraud_score_ingest WHERE score IS NOT NULL GROUP BY day
), based AS (
    SELECT *, if(count(*) OVER past = 28, list(score_p99) OVER past, NULL) AS baseline FROM daily
    WINDOW past AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
), spreads AS (
    SELECT day, scores, score_p99, list_median(baseline) AS baseline_median,
           list_median(list_transform(baseline, lambda x: abs(x - list_median(baseline)))) AS baseline_mad
    FROM based
)
SELECT *,
       if(baseline_mad = 0, 0, round((score_p99 - baseline_median) / (1.4826 * baseline_mad), 6))
           AS anomaly_score,
       CASE WHEN abs(anomaly_score) >= 6 THEN 'page' WHEN abs(anomaly_score) >= 3 THEN 'warn'
            ELSE 'info' END AS severity
FROM spreads
