-- uses: ecl_provision_run, original_snapshots
WITH approved AS (
    SELECT CASE WHEN json_type(doc, '$.aecb.bureau_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> '$.aecb.bureau_score')::DOUBLE END AS score,
           CASE WHEN json_type(doc, '$.fraud.risk_band') = 'VARCHAR' THEN doc ->> '$.fraud.risk_band'
                ELSE 'none' END AS risk_band,
           status = 'written_off'
               OR account_id IN (SELECT account_id FROM exposures WHERE days_past_due >= 90) AS bad,
           ecl_amount
    FROM credit_accounts JOIN original_snapshots USING (decision_id)
    LEFT JOIN ecl_provision_run USING (account_id)
)
SELECT CASE WHEN score BETWEEN 0 AND 1000 THEN (floor(score / 100)::INT * 100)::VARCHAR ELSE 'none' END
           AS bureau_band,
       risk_band, count(*) AS accounts, count(*) FILTER (bad) AS defaulted,
       avg(bad::INT) AS default_rate, coalesce(sum(ecl_amount), 0) AS ecl_total
FROM approved GROUP BY 1, 2
