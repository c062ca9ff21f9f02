WITH found AS (
    SELECT strftime(snapshot_ts, '%Y-%m') AS month, unnest(['fraud_score', 'bureau_score']) AS feature,
           unnest(json_extract(try_cast(inputs AS JSON), ['$.fraud.score', '$.aecb.bureau_score'])) AS raw
    FROM decision_snapshots
), scores AS (
    SELECT month, feature, try_cast(raw AS DOUBLE) AS value FROM found
    WHERE json_type(raw) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), sides AS (
    SELECT m.feature, m.month, s.value, (s.month = m.month)::INT AS own, (s.month <> m.month)::INT AS base
    FROM (SELECT DISTINCT feature, month FROM scores WHERE month > '2025-03') m
    JOIN scores s ON s.feature = m.feature AND s.month IN (m.month, '2025-03')
), shares AS (
    SELECT *, sum(own) OVER whole AS n, sum(base) OVER whole AS base_n,
           sum(own) OVER so_far AS own_so_far, sum(base) OVER so_far AS base_so_far
    FROM sides
    WINDOW whole AS (PARTITION BY feature, month), so_far AS (PARTITION BY feature, month ORDER BY value)
), bins AS (
    SELECT feature, month, n, max(abs(own_so_far / n - base_so_far / base_n)) AS gap,
           greatest(sum(own) / n, 0.0001) AS a, greatest(sum(base) / base_n, 0.0001) AS b
    FROM shares WHERE base_n > 0
    GROUP BY feature, month, n, base_n, least(greatest(floor(value / 100), 0), 9)
)
SELECT feature, month, n::BIGINT AS n, max(gap) AS ks, sum((a - b) * ln(a / b)) AS psi
FROM bins GROUP BY 1, 2, 3
