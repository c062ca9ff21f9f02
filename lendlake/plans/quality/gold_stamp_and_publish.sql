-- uses: feed_arrival_sla, warehouse_fingerprint_parity
WITH runs AS (
    SELECT day, 'gold-' || strftime(day, '%Y-%m-%d') AS dq_run_id, stamped, products, [name FOR name IN [
        CASE WHEN sla.standing IS DISTINCT FROM 'on_time' THEN 'bureau_sla' END,
        CASE WHEN NOT parity.passed THEN 'warehouse' END] IF name IS NOT NULL] AS failed_checks
    FROM (SELECT requested_at::DATE AS day, count(*) AS stamped, count(DISTINCT product_type) AS products
          FROM decisions GROUP BY 1)
    JOIN warehouse_fingerprint_parity parity USING (day)
    LEFT JOIN feed_arrival_sla sla ON sla.source = 'aecb' AND sla.local_day = day
)
SELECT run.day, run.dq_run_id, run.stamped, run.failed_checks, len(run.failed_checks) = 0 AS published,
       marker.dq_run_id AS marker_run_id, coalesce(marker.stamped, 0) AS visible_decisions,
       coalesce(marker.products, 0) AS visible_mart_rows
FROM runs run
ASOF LEFT JOIN (FROM runs WHERE len(failed_checks) = 0) marker ON marker.day <= run.day
