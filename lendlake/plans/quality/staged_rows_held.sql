-- uses: green_runs
SELECT requested_at::DATE AS day, count(*) AS staged, count(g.dq_run_id) AS released,
       count(*) - count(d.dq_run_id) AS held_unstamped,
       count(d.dq_run_id) - count(g.dq_run_id) AS held_not_green, count(g.dq_run_id) = 0 AS page
FROM decisions d LEFT JOIN green_runs g ON g.dq_run_id = d.dq_run_id AND publish_layer = 'gold'
GROUP BY 1
