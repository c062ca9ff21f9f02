WITH prints AS (
    SELECT side, requested_at::DATE AS day, count(*) AS n,
           md5(string_agg(decision_id || '|' || decision_status, ','
                          ORDER BY decision_id, decision_status)) AS fingerprint
    FROM (SELECT 'live' AS side, * FROM decisions
          UNION ALL BY NAME SELECT 'copy' AS side, * FROM warehouse_decisions)
    GROUP BY 1, 2
)
SELECT day, coalesce(l.n, 0) AS left_count, coalesce(r.n, 0) AS right_count,
       l.fingerprint AS left_fingerprint, r.fingerprint AS right_fingerprint,
       abs(left_count - right_count) AS discrepancy,
       coalesce(l.fingerprint = r.fingerprint AND l.n = r.n, false) AS passed
FROM (SELECT * FROM prints WHERE side = 'live') l
FULL JOIN (SELECT * FROM prints WHERE side = 'copy') r USING (day)
