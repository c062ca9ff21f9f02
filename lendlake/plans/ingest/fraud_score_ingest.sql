WITH bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM bronze_objects
    WHERE source IN ('fraud_req', 'fraud_res') AND external_id IS NOT NULL
), usable AS (
    SELECT *, row_number() OVER calls AS nth, lead(object_id) OVER calls IS NULL AS is_last
    FROM bodies WHERE json_type(doc) = 'OBJECT'
    WINDOW calls AS (PARTITION BY source, external_id ORDER BY received_at, object_id)
)
SELECT q.external_id AS decision_id,
       CASE WHEN json_type(q.doc, '$.phone') = 'VARCHAR' THEN q.doc ->> '$.phone' END AS phone_e164,
       CASE WHEN json_type(q.doc, '$.email') = 'VARCHAR' THEN q.doc ->> '$.email' END AS email_norm,
       q.provider_name,
       q.received_at AS provider_request_ts,
       a.received_at AS provider_response_ts,
       CASE WHEN json_type(a.doc, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (a.doc ->> '$.score')::DOUBLE END AS score,
       CASE WHEN json_type(a.doc, '$.risk_band') = 'VARCHAR'
            THEN a.doc ->> '$.risk_band' END AS risk_band,
       CASE WHEN json_type(a.doc, '$.reason_codes') = 'ARRAY'
                 AND list_has_all(['VARCHAR'], json_type(a.doc, '$.reason_codes[*]'))
            THEN a.doc ->> '$.reason_codes[*]' END AS reason_codes,
       q.object_id AS raw_req_object_id,
       a.object_id AS raw_res_object_id
FROM usable q JOIN usable a USING (external_id)
WHERE q.source = 'fraud_req' AND q.nth = 1 AND a.source = 'fraud_res' AND a.is_last
