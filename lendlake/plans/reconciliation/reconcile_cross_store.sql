-- uses: bronze_audit_parity, bronze_silver_row_parity, silver_gold_parity, warehouse_fingerprint_parity, snapshot_replay_verify
WITH checks(check_name, failures) AS (
    SELECT 'bronze_audit', count(*) FROM bronze_audit_parity
    UNION ALL SELECT 'bronze_silver', count(*) FROM bronze_silver_row_parity WHERE NOT passed
    UNION ALL SELECT 'silver_gold', count(*) FROM silver_gold_parity WHERE NOT passed
    UNION ALL SELECT 'warehouse', count(*) FROM warehouse_fingerprint_parity WHERE NOT passed
    UNION ALL SELECT 'replay', count(*)
    FROM snapshot_replay_verify JOIN decision_snapshots USING (snapshot_id)
    WHERE NOT verified AND snapshot_ts BETWEEN TIMESTAMPTZ '2025-06-29 18:00:00+00'
                                           AND TIMESTAMPTZ '2025-06-30 18:00:00+00'
)
SELECT *, failures = 0 AS passed, max(failures) OVER () > 0 AS hold_publication FROM checks
