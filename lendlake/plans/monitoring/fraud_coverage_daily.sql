-- uses: fraud_score_ingest
SELECT requested_at::DATE AS day, count(*) FILTER (decision_status = 'approved') AS approved,
       count(*) FILTER (decision_status = 'approved' AND f.decision_id IS NULL) AS approved_unscored,
       approved_unscored = 0 AS covered, count(f.decision_id) AS scored,
       count(*) FILTER (provider_response_ts > provider_request_ts + INTERVAL 800 MILLISECOND) AS slow,
       slow / nullif(scored, 0) AS slow_rate, coalesce(slow_rate > 0.01, false) AS slow_warning
FROM decisions d LEFT JOIN fraud_score_ingest f ON f.decision_id = d.decision_id GROUP BY 1
