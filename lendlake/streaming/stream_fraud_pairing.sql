SELECT q.object_id AS request_object_id, q.external_id AS decision_id, q.received_at AS requested_at,
       a.object_id AS response_object_id,
       (epoch_us(a.received_at) - epoch_us(q.received_at)) / 1000 AS latency_ms,
       a.object_id IS NOT NULL AS fraud_present
FROM (SELECT * FROM bronze_objects WHERE source = 'fraud_req') q
LEFT JOIN (SELECT * FROM bronze_objects WHERE source = 'fraud_res') a
    ON a.external_id = q.external_id
   AND a.received_at BETWEEN q.received_at AND q.received_at + INTERVAL 3 SECOND
QUALIFY row_number() OVER (PARTITION BY q.object_id ORDER BY a.received_at, a.object_id) = 1
