-- uses: customer_reports, customer_screenings, fraud_score_ingest, profile_load, decision_products
SELECT d.decision_id,
       EXISTS (SELECT 1 FROM customer_reports r
               WHERE r.customer_key = d.customer_key AND report_ts <= requested_at) AS bureau_present,
       EXISTS (SELECT 1 FROM customer_reports r
               WHERE r.customer_key = d.customer_key AND report_ts <= requested_at
                 AND report_ts >= requested_at - to_hours(24 * coalesce(p.product.bureau_fresh_days, 30)))
           AS bureau_fresh,
       d.decision_id IN (SELECT decision_id FROM fraud_score_ingest) AS fraud_present,
       EXISTS (SELECT 1 FROM customer_screenings s
               WHERE s.customer_key = d.customer_key AND screening_ts <= requested_at) AS aml_present,
       EXISTS (SELECT 1 FROM known_customers c JOIN profile_load USING (internal_uuid)
               WHERE c.customer_key = d.customer_key) AS internal_present
FROM decisions d LEFT JOIN decision_products p ON p.decision_id = d.decision_id
