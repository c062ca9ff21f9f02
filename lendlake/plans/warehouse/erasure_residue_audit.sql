-- uses: profile_load, bureau_xml_ingest
WITH held(store, uuid, national_id) AS (
    SELECT 'known_customers', internal_uuid, emirates_id FROM known_customers
    UNION ALL SELECT 'identity_observations', internal_uuid, emirates_id FROM identity_observations
    UNION ALL SELECT 'profiles', internal_uuid, NULL FROM profile_load
    UNION ALL SELECT 'bureau_reports', NULL, emirates_id FROM bureau_xml_ingest
)
SELECT internal_uuid, store, erasure_requested_at, count(*) AS records,
       erasure_requested_at < TIMESTAMPTZ '2025-05-31 18:00:00Z' AS overdue
FROM source_profiles JOIN held
    ON lower(trim(internal_uuid, ' ')) = nullif(lower(trim(uuid, ' ')), '')
    OR lower(trim(emirates_id, ' ')) = nullif(lower(trim(national_id, ' ')), '')
WHERE erasure_requested_at <= TIMESTAMPTZ '2025-06-30 18:00:00Z'
GROUP BY internal_uuid, store, erasure_requested_at
