-- uses: customer_reports, customer_screenings, fraud_score_ingest, profile_load
SELECT d.decision_id, f.score AS fraud_score, f.risk_band, r.bureau_batch_id, r.bureau_score,
       r.report_ts, s.aml_event_id, s.status AS aml_status, p.internal_uuid, p.kyc_status
FROM decisions d
LEFT JOIN fraud_score_ingest f ON f.decision_id = d.decision_id
LEFT JOIN customer_reports r ON r.customer_key = d.customer_key AND r.is_newest
LEFT JOIN customer_screenings s ON s.customer_key = d.customer_key AND s.is_newest
LEFT JOIN known_customers c ON c.customer_key = d.customer_key
LEFT JOIN profile_load p ON p.internal_uuid = c.internal_uuid
