-- uses: decision_inputs_latest, decision_products
SELECT d.decision_id, bureau_batch_id, bureau_score,
       CASE WHEN aml_event_id IS NULL THEN 'blocked'
            WHEN d.decision_id NOT IN (SELECT decision_id FROM fraud_score_ingest) THEN 'manual_review'
            ELSE 'full_inputs' END AS new_policy_code,
       CASE WHEN aml_event_id IS NULL THEN 'blocked'
            WHEN d.decision_id NOT IN (SELECT decision_id FROM fraud_score_ingest) THEN 'escalated'
            WHEN requested_amount > product.max_exposure_aed THEN 'limit_reduced'
            ELSE 'reaffirmed' END AS outcome,
       (SELECT last(snapshot_id ORDER BY snapshot_ts, snapshot_id) FROM decision_snapshots s
        WHERE s.decision_id = d.decision_id) AS supersedes_snapshot_id,
       'aecb_arrived' AS triggered_by
FROM decisions d JOIN decision_inputs_latest USING (decision_id)
LEFT JOIN decision_products USING (decision_id)
WHERE decision_status = 'approved' AND policy_code = 'degraded_no_bureau' AND report_ts > requested_at
  AND NOT EXISTS (SELECT 1 FROM decision_snapshots s
                  WHERE s.decision_id = d.decision_id AND s.supersedes_snapshot_id IS NOT NULL)
