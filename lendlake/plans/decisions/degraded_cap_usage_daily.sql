-- uses: decision_caps
SELECT as_of_date, product_id, policy_code, count(*) AS count_used,
       sum(amount)::DECIMAL(28, 2) AS exposure_used_aed,
       any_value(cap.daily_count_cap) AS daily_count_cap,
       any_value(cap.daily_exposure_cap_aed) AS daily_exposure_cap_aed,
       count(*) FILTER (amount > cap.per_decision_max_aed) AS oversized,
       CASE WHEN daily_count_cap IS NULL THEN 'no_cap'
            WHEN count_used <= daily_count_cap AND exposure_used_aed <= daily_exposure_cap_aed
                 AND oversized = 0 THEN 'within'
            ELSE 'breached' END AS standing
FROM decision_caps
WHERE decision_status = 'approved' AND product_id IS NOT NULL AND starts_with(policy_code, 'degraded')
GROUP BY 1, 2, 3
