WITH audited AS (SELECT unnest(objects, recursive := true) FROM ingestion_runs)
SELECT object_key, 'not_audited' AS problem, count(*) AS occurrences, min(received_at) AS first_seen
FROM bronze_objects ANTI JOIN audited USING (object_key) GROUP BY object_key
UNION ALL
SELECT object_key, 'object_missing', count(*), min(created_at)
FROM audited ANTI JOIN bronze_objects USING (object_key) GROUP BY object_key
