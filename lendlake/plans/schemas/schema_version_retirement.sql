WITH entries AS (
    SELECT effective_from, entry_id, unnest(feed_schema) FROM reference_entries
    WHERE kind = 'feed_schema' AND feed_schema IS NOT NULL
), versions AS (
    SELECT source, version, last(status ORDER BY effective_from, entry_id) AS status
    FROM entries GROUP BY ALL
), facts AS (
    SELECT *,
           version IS NOT DISTINCT FROM (
               SELECT last(e.version ORDER BY effective_from, entry_id) FROM entries e
               WHERE e.source = v.source AND e.status = 'active') AS is_current,
           (SELECT max(received_at::DATE) FROM bronze_objects
            WHERE schema_source = v.source AND schema_version = v.version) AS last_seen_on,
           (SELECT count(*) FROM bronze_objects
            WHERE schema_source = v.source AND schema_version = v.version
              AND received_at::DATE BETWEEN DATE '2025-06-17' AND DATE '2025-06-30') AS recent_objects
    FROM versions v
)
SELECT *, status IN ('active', 'deprecated') AND NOT is_current AND recent_objects = 0 AS can_retire
FROM facts
