-- uses: scenario_losses
SELECT account_id,
       coalesce(sum(ecl_amount) FILTER (month(as_of_date) = 11), 0) AS ecl_prev,
       coalesce(sum(ecl_amount) FILTER (month(as_of_date) = 12), 0) AS ecl_now,
       ecl_now - ecl_prev AS delta,
       CASE WHEN month(min(as_of_date)) = 12 THEN 'new' WHEN month(max(as_of_date)) = 11 THEN 'gone'
            WHEN count(DISTINCT stage) = 2 THEN 'stage_changed' ELSE 'remeasured' END AS movement
FROM scenario_losses WHERE staging = 'recorded' AND missing IS NULL GROUP BY account_id
