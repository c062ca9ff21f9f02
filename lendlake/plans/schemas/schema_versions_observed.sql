WITH traffic AS (
    SELECT schema_source AS source, schema_version AS version, received_at::DATE AS observed_on,
           count(*) AS objects
    FROM bronze_objects WHERE schema_source <> '' AND schema_version <> '' GROUP BY 1, 2, 3
), registered AS (
    SELECT unnest(feed_schema) FROM reference_entries WHERE kind = 'feed_schema'
)
SELECT t.source, t.version, t.observed_on, t.objects,
       CASE WHEN bool_or(r.version = t.version) THEN 'registered'
            WHEN count(r.version) > 0 THEN 'unknown_minor' ELSE 'unknown_major' END AS standing,
       count(r.version) > 0 AS accepted
FROM traffic t LEFT JOIN registered r
    ON r.source = t.source AND split_part(r.version, '.', 1) = split_part(t.version, '.', 1)
GROUP BY 1, 2, 3, 4
