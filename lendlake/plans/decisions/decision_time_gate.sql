-- uses: fraud_score_ingest
WITH judged AS (
    SELECT d.decision_id, d.decision_status, [rule FOR rule IN [
        CASE WHEN d.requested_amount < 0 THEN 'gold_decision_requested_amount_positive' END,
        CASE WHEN f.decision_id IS NOT NULL AND f.provider_response_ts IS NULL
             THEN 'silver_fraud_score_has_response_ts' END,
        CASE WHEN f.decision_id IS NOT NULL AND f.score IS NULL THEN 'silver_fraud_score_has_score' END,
        CASE WHEN f.score < 0 OR f.score > 1000 THEN 'silver_fraud_score_value_range' END
    ] IF rule IS NOT NULL] AS failures
    FROM decisions d LEFT JOIN fraud_score_ingest f ON f.decision_id = d.decision_id
)
SELECT decision_id, failures, len(failures) = 0 AS must_pass,
       CASE WHEN len(failures) = 0 THEN decision_status ELSE 'blocked' END AS decision_status
FROM judged
