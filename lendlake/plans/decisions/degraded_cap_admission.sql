-- uses: decision_caps
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT decision_id, as_of_date, product_id, amount, cap,
           dense_rank() OVER (ORDER BY as_of_date, product_id) AS pool,
           row_number() OVER (PARTITION BY as_of_date, product_id
                              ORDER BY requested_at, decision_id) AS turn
    FROM decision_caps WHERE policy_code = 'degraded_no_bureau'
), walk(pool, turn, reason, count_used, exposure_used_aed) AS (
    SELECT DISTINCT pool, 0::BIGINT, '', 0::BIGINT, 0::DECIMAL(18, 2) FROM queue
    UNION ALL
    SELECT pool, turn, verdict, count_used + (verdict = 'within_degraded_caps')::INT,
           exposure_used_aed + if(verdict = 'within_degraded_caps', amount, 0)
    FROM (
        SELECT q.pool, q.turn, q.amount, w.count_used, w.exposure_used_aed,
               CASE WHEN q.cap IS NULL THEN 'no_degraded_cap_configured'
                    WHEN q.amount > q.cap.per_decision_max_aed THEN 'exceeds_per_decision_max'
                    WHEN w.count_used + 1 > q.cap.daily_count_cap THEN 'daily_count_cap_exhausted'
                    WHEN w.exposure_used_aed + q.amount > q.cap.daily_exposure_cap_aed
                        THEN 'daily_exposure_cap_exhausted'
                    ELSE 'within_degraded_caps' END AS verdict
        FROM walk w JOIN queue q ON q.pool = w.pool AND q.turn = w.turn + 1)
)
SELECT decision_id, as_of_date, product_id, reason = 'within_degraded_caps' AS allowed, reason,
       count_used, exposure_used_aed
FROM queue JOIN walk USING (pool, turn)
