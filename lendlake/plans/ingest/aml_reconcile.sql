-- uses: readable_deliveries
SELECT event_id AS aml_event_id,
       first(full_name ORDER BY received_at, object_id) AS full_name,
       first(dob ORDER BY received_at, object_id) AS dob,
       last(screening_ts ORDER BY received_at, object_id) AS screening_ts,
       last(status ORDER BY received_at, object_id) AS status,
       last(detail_keys ORDER BY received_at, object_id) AS detail_keys,
       last(object_id ORDER BY received_at, object_id) AS raw_object_id,
       min(received_at) AS created_at
FROM readable_deliveries GROUP BY event_id
