-- uses: rule_picks
SELECT observation_id, arg_min(customer_key, priority) AS customer_key,
       coalesce(['emirates_id_exact', 'internal_uuid_exact', 'phone_email_exact',
                 'name_dob_exact_norm'][min(priority)], 'unmatched') AS match_rule,
       [1.0, 1.0, 0.85, 0.65][min(priority)]::DOUBLE AS confidence,
       count(DISTINCT customer_key) > 1 AS needs_review
FROM identity_observations LEFT JOIN rule_picks USING (observation_id) GROUP BY observation_id
