SELECT dq_run_id, executed_at, executed_at::DATE AS day, unnest(results, recursive := true)
FROM dq_runs
