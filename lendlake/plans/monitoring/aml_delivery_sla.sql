-- uses: readable_deliveries
WITH deliveries AS (
    SELECT is_timed, (first(screening_ts) OVER sent)::DATE AS day, row_number() OVER sent = 1 AS is_first,
           if(is_timed, (epoch_us(received_at) - epoch_us(screening_ts)) / 1e6, NULL) AS delay
    FROM readable_deliveries
    WINDOW sent AS (PARTITION BY event_id, if(is_timed, screening_ts, NULL) ORDER BY received_at)
)
SELECT day, count(*) FILTER (is_first AND is_timed) AS results,
       count(*) FILTER (is_first AND NOT is_timed) AS untimed, count(*) FILTER (NOT is_first) AS resends,
       count(*) FILTER (is_first AND delay > 60) AS late,
       max(delay) FILTER (is_first) AS longest_delay_seconds, late * 1000 <= results AS on_target
FROM deliveries GROUP BY day
