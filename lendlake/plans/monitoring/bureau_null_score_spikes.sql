-- uses: bureau_xml_ingest
WITH daily AS (
    SELECT report_ts::DATE AS day, count(*) AS reports,
           count(*) FILTER (bureau_score IS NULL) / count(*) AS null_rate
    FROM bureau_xml_ingest WHERE report_ts IS NOT NULL GROUP BY 1
), based AS (
    SELECT *, (SELECT avg(p.null_rate) FROM daily p WHERE d.day - p.day BETWEEN 1 AND 7) AS baseline_rate
    FROM daily d
)
SELECT *, coalesce(round(null_rate - baseline_rate, 9) > 0.05, false) AS spike FROM based
