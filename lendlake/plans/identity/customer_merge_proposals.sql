-- uses: rule_picks
WITH strong AS (
    SELECT *, ['emirates_id', 'internal_uuid', 'phone_email'][priority] AS signal
    FROM rule_picks WHERE priority < 4
), merged AS (
    SELECT customer_key AS a, unnest(merges).to_customer_key AS b FROM known_customers
)
SELECT later.customer_key AS from_customer_key, earlier.customer_key AS to_customer_key,
       count(DISTINCT observation_id) AS observations,
       list_sort(list_distinct(flatten(list([earlier.signal, later.signal])))) AS signals
FROM strong earlier JOIN strong later USING (observation_id)
WHERE (earlier.created_at, earlier.customer_key) < (later.created_at, later.customer_key)
  AND NOT EXISTS (SELECT 1 FROM merged
                  WHERE list_sort([a, b]) = list_sort([earlier.customer_key, later.customer_key]))
GROUP BY 1, 2
