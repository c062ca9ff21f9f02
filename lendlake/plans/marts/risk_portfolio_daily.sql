-- uses: rule_results
WITH volumes AS (
    SELECT requested_at::DATE AS as_of_date, product_type, count(*) AS decisions_total,
           count(*) FILTER (decision_status = 'approved') AS approvals_total,
           count(*) FILTER (decision_status = 'declined') AS declines_total,
           count(*) FILTER (starts_with(decision_policy, 'degraded')) AS degraded_total,
           avg(requested_amount) AS avg_requested_amount
    FROM decisions GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM rule_results
           WHERE day = as_of_date AND severity = 'MUST_PASS' AND NOT passed) AS dq_must_pass_failures
FROM volumes
