-- uses: aml_webhook_intake
WITH accepted AS (
    SELECT object_id, received_at, event_id, try_cast(body AS JSON) AS doc
    FROM aml_webhook_intake JOIN bronze_objects USING (object_id) WHERE verdict = 'accepted'
), texts AS (
    SELECT *, list_transform(
        ['$.screening_ts', '$.ts', '$.subject.dob', '$.subject.full_name', '$.status'],
        lambda path: CASE WHEN json_type(doc, path) = 'VARCHAR' THEN nullif(doc ->> path, '') END) AS t
    FROM accepted
), fields AS (
    SELECT *, coalesce(t[1], t[2]) AS time_text, t[3] AS dob_text FROM texts
)
SELECT object_id, received_at, event_id, t[4] AS full_name, try_cast(dob_text AS DATE) AS dob,
       coalesce(try_cast(time_text AS TIMESTAMPTZ), received_at) AS screening_ts,
       time_text IS NOT NULL AS is_timed,
       lower(coalesce(t[5], 'unknown')) AS status,
       list_sort(coalesce(json_keys(doc, '$.match_details'), [])) AS detail_keys
FROM fields
WHERE (dob_text IS NULL
       OR regexp_full_match(dob_text, '\d{4}-\d\d-\d\d') AND try_cast(dob_text AS DATE) IS NOT NULL)
  AND (time_text IS NULL
       OR regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:\d\d)?)?')
          AND time_text[12:13] < '24' AND try_cast(time_text AS TIMESTAMPTZ) IS NOT NULL)
