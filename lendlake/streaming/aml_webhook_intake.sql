WITH secret AS (
    SELECT unhex(rpad(hex('demo-webhook-secret'), 128, '0'))::BIT AS padded
), pads AS (
    SELECT xor(padded, unhex(repeat('36', 64))::BIT)::BLOB AS inner_pad,
           xor(padded, unhex(repeat('5c', 64))::BIT)::BLOB AS outer_pad
    FROM secret
), checked AS (
    SELECT object_id, received_at, body,
           CASE WHEN json_valid(body) THEN body::JSON END AS doc,
           regexp_replace(signature, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') = sha256(
               (SELECT outer_pad FROM pads)
               || unhex(sha256((SELECT inner_pad FROM pads) || encode(body)))) AS signed
    FROM bronze_objects WHERE source = 'aml'
), named AS (
    SELECT *,
           coalesce(
               CASE WHEN json_type(doc, '$.event_id') = 'VARCHAR' THEN nullif(doc ->> '$.event_id', '')
                    WHEN json_type(doc, '$.event_id') LIKE '%INT' THEN nullif(doc ->> '$.event_id', '0')
               END,
               CASE WHEN json_type(doc, '$.id') = 'VARCHAR' THEN nullif(doc ->> '$.id', '')
                    WHEN json_type(doc, '$.id') LIKE '%INT' THEN nullif(doc ->> '$.id', '0')
               END) AS named_event
    FROM checked
), judged AS (
    SELECT *,
           CASE WHEN signed IS NOT TRUE THEN 'invalid_signature'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'invalid_json'
                WHEN named_event IS NULL THEN 'missing_event_id' ELSE 'accepted' END AS verdict
    FROM named
)
SELECT object_id, verdict,
       CASE verdict WHEN 'accepted' THEN 200 WHEN 'invalid_signature' THEN 401 ELSE 400 END
           AS http_status,
       CASE WHEN verdict = 'accepted' THEN named_event END AS event_id,
       CASE WHEN verdict = 'accepted' THEN sha256(body) END AS sha256_hex,
       received_at::DATE AS ingest_date
FROM judged
