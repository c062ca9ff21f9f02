-- uses: decision_policy_derive
SELECT strftime(requested_at, '%Y-%m') AS month, d.policy_code AS recorded_policy,
       p.policy_code AS derived_policy, reason, count(*) AS decisions,
       count(*) FILTER (decision_status = 'approved' AND NOT allowed) AS unsupported_approvals,
       coalesce(sum(requested_amount) FILTER (
           decision_status = 'approved' AND NOT allowed AND requested_amount > 0), 0)
           AS unsupported_exposure_aed
FROM decisions d JOIN decision_policy_derive p USING (decision_id) GROUP BY 1, 2, 3, 4
