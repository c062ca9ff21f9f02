-- uses: identity_keys_normalize
WITH o AS (SELECT * FROM identity_keys_normalize), agreements AS (
    SELECT observation_id, customer_key, created_at, 1 AS priority
    FROM o JOIN known_customers USING (emirates_id) WHERE emirates_id <> ''
    UNION ALL SELECT observation_id, customer_key, created_at, 2
    FROM o JOIN known_customers USING (internal_uuid) WHERE internal_uuid <> ''
    UNION ALL SELECT observation_id, customer_key, created_at, 3
    FROM o JOIN known_customers USING (phone_e164, email_norm) WHERE email_norm <> ''
    UNION ALL SELECT observation_id, customer_key, created_at, 4
    FROM o JOIN known_customers USING (full_name_norm, dob)
)
SELECT * FROM agreements
QUALIFY row_number() OVER (PARTITION BY observation_id, priority ORDER BY created_at, customer_key) = 1
