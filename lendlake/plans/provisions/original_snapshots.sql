SELECT decision_id, snapshot_id, sha256_hex, try_cast(inputs AS JSON) AS doc,
       count(*) OVER (PARTITION BY decision_id) AS snapshots
FROM decision_snapshots
QUALIFY row_number() OVER (PARTITION BY decision_id ORDER BY snapshot_ts, snapshot_id) = 1
