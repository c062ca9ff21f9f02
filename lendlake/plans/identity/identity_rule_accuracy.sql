-- uses: identity_match_known
WITH opinions AS (
    SELECT observation_id, customer_keys FROM identity_reviews WHERE customer_keys IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY observation_id ORDER BY reviewed_at DESC, review_id DESC) = 1
), counts AS (
    SELECT match_rule, count(*) AS observations, count(customer_keys) AS reviewed,
           count(*) FILTER (list_contains(customer_keys, customer_key)
                            OR customer_key IS NULL AND len(customer_keys) = 0) AS agreed,
           max(confidence) AS claimed, agreed / nullif(reviewed, 0) AS agreement
    FROM identity_match_known LEFT JOIN opinions USING (observation_id) GROUP BY match_rule
), intervals AS (
    SELECT *, 1.96 ^ 2 / nullif(reviewed, 0) AS pull,
           1.96 * sqrt((agreement * (1 - agreement) + pull / 4) / reviewed) AS spread
    FROM counts
)
SELECT * EXCLUDE (pull, spread), (agreement + pull / 2 - spread) / (1 + pull) AS agreement_low,
       (agreement + pull / 2 + spread) / (1 + pull) AS agreement_high,
       coalesce(claimed > round(agreement_high, 6), false) AS overconfident
FROM intervals
