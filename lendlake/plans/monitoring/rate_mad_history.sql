-- uses: aml_reconcile
WITH daily(metric, day, observed) AS (
    SELECT 'approval_rate', requested_at::DATE,
        count(*) FILTER (decision_status = 'approved') / count(*) FROM decisions GROUP BY 2
    UNION ALL SELECT 'aml_potential_match_rate', screening_ts::DATE,
        count(*) FILTER (status = 'potential_match') / count(*) FROM aml_reconcile GROUP BY 2
    UNION ALL SELECT 'aml_no_details_rate', screening_ts::DATE,
        count(*) FILTER (len(detail_keys) = 0) / count(*) FROM aml_reconcile GROUP BY 2
), based AS (
    SELECT *, if(count(*) OVER past = 28, list(observed) OVER past, NULL) AS baseline FROM daily
    WINDOW past AS (PARTITION BY metric ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
), spreads AS (
    SELECT metric, day, observed, list_median(baseline) AS baseline_median,
           list_median(list_transform(baseline, lambda x: abs(x - list_median(baseline)))) AS baseline_mad
    FROM based
)
SELECT *, if(baseline_mad = 0, 0, round((observed - baseline_median) / (1.4826 * baseline_mad), 6)) AS score,
       CASE WHEN abs(score) >= 6 THEN 'page' WHEN abs(score) >= 3 THEN 'warn' ELSE 'info' END AS severity
FROM spreads
