-- uses: aml_reconcile
SELECT aml_event_id, full_name, dob, screening_ts, status, raw_object_id,
       (SELECT count(*) FROM readable_deliveries WHERE event_id = aml_event_id) AS deliveries
FROM aml_reconcile
