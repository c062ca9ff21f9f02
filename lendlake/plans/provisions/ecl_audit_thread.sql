-- uses: ecl_provision_run, original_snapshots
SELECT account_id, decision_id, requested_at, policy_code, snapshot_id, sha256_hex AS snapshot_sha256,
       coalesce(snapshots, 0) AS snapshots, stage, ecl_amount,
       CASE WHEN requested_at IS NULL THEN 'decision' WHEN snapshot_id IS NULL THEN 'snapshot'
            WHEN ecl_amount IS NULL THEN 'provision' END AS broken_at
FROM credit_accounts
LEFT JOIN decisions USING (decision_id)
LEFT JOIN original_snapshots USING (decision_id)
LEFT JOIN ecl_provision_run USING (account_id)
