-- uses: original_snapshots
WITH scored AS (
    SELECT day, approved, score, approved * 10 + least(floor(score / 100), 9) AS cell,
           dense_rank() OVER (ORDER BY day) AS place
    FROM (SELECT requested_at::DATE AS day, (decision_status = 'approved')::INT AS approved,
                 try_cast(doc -> '$.fraud.score' AS DOUBLE) AS score
          FROM decisions JOIN original_snapshots USING (decision_id)
          WHERE json_type(doc, '$.fraud.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
    WHERE score BETWEEN 0 AND 1000
), sides AS (
    SELECT d.day, d.place > 28 AS warm, s.approved, s.score, s.cell, s.place = d.place AS own
    FROM (SELECT DISTINCT day, place FROM scored) d JOIN scored s ON d.place - s.place BETWEEN 0 AND 28
), figures AS (
    SELECT day, warm, count(*) FILTER (own) AS n, count(*) FILTER (NOT own) AS base_n,
           avg(approved) FILTER (own) AS approval_rate, avg(score) FILTER (own) AS mean_score,
           round(approval_rate - avg(approved) FILTER (warm AND NOT own), 6) AS approval_shift,
           round(mean_score - avg(score) FILTER (warm AND NOT own), 6) AS score_shift
    FROM sides GROUP BY day, warm
), cells AS (
    SELECT day, greatest(count(*) FILTER (own) / n, 0.0001) AS a,
           greatest(count(*) FILTER (NOT own) / base_n, 0.0001) AS b
    FROM sides JOIN figures USING (day, warm) WHERE warm GROUP BY day, cell, n, base_n
)
SELECT day, n, approval_rate, mean_score, approval_shift, score_shift, joint_psi,
       CASE WHEN coalesce(joint_psi, 0) < 0.25 THEN 'info'
            WHEN approval_shift > 0 AND score_shift > 0 THEN 'page' ELSE 'warn' END AS severity
FROM figures
LEFT JOIN (SELECT day, sum((a - b) * ln(a / b)) AS joint_psi FROM cells GROUP BY day) USING (day)
