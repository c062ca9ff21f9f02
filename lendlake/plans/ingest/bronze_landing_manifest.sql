SELECT object_id, source, object_key, external_id, received_at::DATE AS ingest_date,
       CASE source WHEN 'aecb' THEN 'application/xml' WHEN 'internal_profile' THEN 'text/csv'
                   ELSE 'application/json' END AS content_type,
       strlen(body) AS byte_count, sha256(body) AS sha256_hex, row_number() OVER versions AS version,
       CASE lag(body) OVER versions = body WHEN true THEN 'same' WHEN false THEN 'drifted'
                                           ELSE 'first' END AS change
FROM bronze_objects WINDOW versions AS (PARTITION BY object_key ORDER BY received_at, object_id)
