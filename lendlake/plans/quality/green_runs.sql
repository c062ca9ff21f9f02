-- uses: rule_results
SELECT dq_run_id, executed_at, publish_layer FROM dq_runs
WHERE status = 'succeeded'
  AND dq_run_id NOT IN (SELECT dq_run_id FROM rule_results WHERE severity = 'MUST_PASS' AND NOT passed)
