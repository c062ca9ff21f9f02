WITH cases AS (
    SELECT decision_id, first(channel ORDER BY recorded_at, finding_id) AS channel,
           min(recorded_at) AS opened_at,
           max(recorded_at) FILTER (outcome IN ('confirmed', 'cleared')) AS decided_at,
           list(outcome ORDER BY recorded_at, finding_id)
               FILTER (outcome IN ('confirmed', 'cleared')) AS verdicts
    FROM fraud_findings GROUP BY decision_id
)
SELECT decision_id, channel, opened_at, decided_at, coalesce(verdicts[-1], 'open') AS outcome,
       coalesce(list_unique(verdicts) = 2, false) AS overturned, product_type,
       CASE WHEN verdicts[-1] = 'confirmed' AND decision_status = 'approved'
            THEN requested_amount END AS fraud_amount
FROM cases LEFT JOIN decisions USING (decision_id)
