-- uses: aml_reconcile, identity_observations_build
SELECT c.customer_key, s.*,
       row_number() OVER (PARTITION BY c.customer_key
                          ORDER BY screening_ts DESC, aml_event_id DESC) = 1 AS is_newest
FROM aml_reconcile s
JOIN identity_observations_build o ON o.source = 'aml' AND o.source_record_id = s.aml_event_id
JOIN known_customers c ON c.full_name_norm = o.full_name_norm AND c.dob = s.dob
