WITH newest AS (
    SELECT object_key, sha256(last(body ORDER BY received_at, object_id)) AS actual
    FROM bronze_objects GROUP BY object_key
), broken AS (
    SELECT snapshot_id, decision_id, snapshot_ts, a.object_key,
           if(actual IS NULL, 'missing', 'changed') AS problem
    FROM (SELECT *, unnest(artifacts) AS a FROM decision_snapshots)
    LEFT JOIN newest ON newest.object_key = a.object_key
    WHERE actual IS DISTINCT FROM a.sha256_hex
), loans AS (
    SELECT object_key, count(*) AS accounts, sum(outstanding_principal) AS principal
    FROM (SELECT DISTINCT object_key, decision_id FROM broken)
    JOIN credit_accounts c USING (decision_id)
    LEFT JOIN exposures x ON x.account_id = c.account_id AND as_of_date = DATE '2025-12-31'
    WHERE status = 'active' GROUP BY object_key
)
SELECT object_key, problem, count(DISTINCT snapshot_id) AS snapshots, min(snapshot_ts) AS first_used_at,
       count(DISTINCT decision_id) AS decisions,
       count(DISTINCT decision_id) FILTER (decision_status = 'approved') AS approvals,
       coalesce(max(accounts), 0) AS open_accounts,
       coalesce(max(principal), 0)::DECIMAL(28, 2) AS principal_at_stake
FROM broken LEFT JOIN decisions USING (decision_id) LEFT JOIN loans USING (object_key)
GROUP BY object_key, problem
