WITH held AS (
    SELECT 'emirates_id' AS guard, emirates_id AS value, '' AS second_value, * FROM known_customers
    UNION ALL SELECT 'internal_uuid', internal_uuid, '', * FROM known_customers
    UNION ALL SELECT 'phone_email', phone_e164, email_norm, * FROM known_customers
)
SELECT guard, value, second_value, count(*) AS customers,
       first(customer_key ORDER BY created_at, customer_key) AS survivor_key
FROM held WHERE value IS NOT NULL AND second_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
