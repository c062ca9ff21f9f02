-- uses: snapshot_replay_verify
WITH originals AS (
    SELECT decision_id, snapshot_id, try_cast(dq_summary AS JSON) -> '$.must_pass' AS claim
    FROM decision_snapshots
    QUALIFY row_number() OVER (PARTITION BY decision_id ORDER BY snapshot_ts, snapshot_id) = 1
), linked AS (
    SELECT d.decision_id, o.snapshot_id, v.verified,
           CASE WHEN json_type(claim) = 'BOOLEAN' THEN claim::VARCHAR = 'true' END AS embedded_pass,
           d.dq_run_id, run.status,
           CASE WHEN run.dq_run_id IS NOT NULL THEN list_sort(list_distinct(coalesce(
               [r.rule_id FOR r IN run.results IF r.severity = 'MUST_PASS' AND NOT r.passed], [])))
           END AS failed_rules
    FROM decisions d
    LEFT JOIN originals o ON o.decision_id = d.decision_id
    LEFT JOIN snapshot_replay_verify v ON v.snapshot_id = o.snapshot_id
    LEFT JOIN dq_runs run ON run.dq_run_id = d.dq_run_id
)
SELECT * EXCLUDE (status),
       CASE WHEN snapshot_id IS NULL THEN 'no_snapshot' WHEN NOT verified THEN 'not_verified'
            WHEN embedded_pass IS NULL THEN 'no_verdict' WHEN NOT embedded_pass THEN 'failed_at_decision'
            WHEN status IS NULL THEN 'no_run'
            WHEN status <> 'succeeded' OR len(failed_rules) > 0 THEN 'run_not_green'
            ELSE 'clean' END AS verdict
FROM linked
