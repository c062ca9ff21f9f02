WITH marts AS (
    SELECT live, requested_at::DATE AS as_of_date, product_type, count(*) AS n,
           count(*) FILTER (decision_status = 'approved') AS approved,
           count(*) FILTER (decision_status = 'declined') AS declined,
           (100 * sum(requested_amount))::HUGEINT AS cents, count(requested_amount) AS amounts,
           ((sign(cents) * ((2 * abs(cents) + amounts) // (2 * amounts)))::BIGINT * 0.01)::DECIMAL(18, 2)
               AS mean
    FROM (SELECT true AS live, * FROM decisions
          UNION ALL BY NAME SELECT false AS live, * FROM warehouse_decisions)
    GROUP BY live, as_of_date, product_type
)
SELECT as_of_date, product_type, coalesce(l.n, 0) AS left_decisions, coalesce(r.n, 0) AS right_decisions,
       l.mean AS left_avg_amount, r.mean AS right_avg_amount,
       list_filter([if(coalesce(l.approved, 0) != coalesce(r.approved, 0), 'approvals_total', NULL),
                    if(l.mean IS DISTINCT FROM r.mean, 'avg_requested_amount', NULL),
                    if(left_decisions != right_decisions, 'decisions_total', NULL),
                    if(coalesce(l.declined, 0) != coalesce(r.declined, 0), 'declines_total', NULL)],
                   lambda name: name IS NOT NULL) AS differing,
       CASE WHEN r.n IS NULL THEN 'missing_in_warehouse' WHEN l.n IS NULL THEN 'only_in_warehouse'
            WHEN len(differing) > 0 THEN 'differs' ELSE 'agrees' END AS standing,
       standing = 'agrees' AS passed
FROM (FROM marts WHERE live) l FULL JOIN (FROM marts WHERE NOT live) r USING (as_of_date, product_type)
