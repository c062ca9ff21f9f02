SELECT source, date_trunc('hour', received_at) AS hour_start, count(*) AS objects,
       sum(strlen(body))::BIGINT AS total_bytes, max(strlen(body)) AS max_bytes
FROM bronze_objects GROUP BY ALL
