-- uses: exposure_positions
SELECT x.*, CASE WHEN status = 'written_off' THEN 'S3' WHEN days_past_due < 30 THEN 'S1'
                 WHEN days_past_due < 90 THEN 'S2' ELSE 'S3' END AS proposed_stage
FROM exposure_positions x JOIN credit_accounts USING (account_id) WHERE as_of_date = DATE '2025-12-31'
