-- uses: green_runs
SELECT d.decision_id, coalesce(d.dq_run_id, g.dq_run_id) AS dq_run_id,
       CASE WHEN d.dq_run_id IS NOT NULL THEN 'kept'
            WHEN g.dq_run_id IS NOT NULL THEN 'stamped' ELSE 'waiting' END AS action
FROM decisions d
ASOF LEFT JOIN (SELECT executed_at, min(dq_run_id) AS dq_run_id FROM green_runs
                WHERE publish_layer = 'gold' GROUP BY executed_at) g ON d.created_at <= g.executed_at
