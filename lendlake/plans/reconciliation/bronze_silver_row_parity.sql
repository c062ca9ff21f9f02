-- uses: bureau_xml_ingest, profile_load, fraud_score_ingest, aml_reconcile
WITH audited AS (
    SELECT source AS feed, created_at::DATE AS day, count(DISTINCT object_key) AS n
    FROM (SELECT source, unnest(objects, recursive := true) FROM ingestion_runs)
    WHERE source IN ('aecb', 'fraud', 'aml', 'internal_profile') GROUP BY ALL
), arrivals(feed, arrived_at) AS (
    SELECT 'aecb', received_at FROM bureau_xml_ingest JOIN bronze_objects ON object_id = raw_object_id
    UNION ALL SELECT 'internal_profile', received_at
    FROM profile_load JOIN bronze_objects ON object_id = raw_object_id
    UNION ALL SELECT 'fraud', provider_request_ts FROM fraud_score_ingest
    UNION ALL SELECT 'aml', created_at FROM aml_reconcile
), conformed AS (
    SELECT feed, arrived_at::DATE AS day, count(*) AS n FROM arrivals GROUP BY ALL
)
SELECT feed, day, coalesce(a.n, 0) AS left_count, coalesce(c.n, 0) AS right_count,
       abs(left_count - right_count) AS discrepancy, left_count / 100 AS allowed,
       discrepancy <= allowed AS passed
FROM audited a FULL JOIN conformed c USING (feed, day)
