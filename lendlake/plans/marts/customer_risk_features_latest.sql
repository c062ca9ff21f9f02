-- uses: customer_reports, customer_screenings, fraud_score_ingest
WITH scores AS (
    SELECT c.customer_key, f.score, f.provider_response_ts
    FROM fraud_score_ingest f
    JOIN identity_observations_build o ON o.source = 'fraud' AND o.source_record_id = f.decision_id
    JOIN known_customers c ON c.phone_e164 = o.phone_e164 AND c.email_norm = nullif(o.email_norm, '')
    QUALIFY row_number() OVER (PARTITION BY c.customer_key
                               ORDER BY provider_response_ts DESC, decision_id DESC) = 1
)
SELECT c.customer_key, r.bureau_score, f.score AS fraud_score, s.status AS aml_status,
       greatest(r.report_ts, f.provider_response_ts, s.screening_ts) AS latest_input_ts
FROM known_customers c
LEFT JOIN customer_reports r ON r.customer_key = c.customer_key AND r.is_newest
LEFT JOIN customer_screenings s ON s.customer_key = c.customer_key AND s.is_newest
LEFT JOIN scores f ON f.customer_key = c.customer_key
