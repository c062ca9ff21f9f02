-- uses: green_runs
SELECT decision_id, product_type, requested_amount, requested_at, decision_status, dq_run_id,
       executed_at AS last_green_at
FROM decisions
JOIN (SELECT * FROM green_runs WHERE publish_layer = 'gold'
      ORDER BY executed_at DESC, dq_run_id DESC LIMIT 1) USING (dq_run_id)
