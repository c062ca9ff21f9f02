WITH ages AS (
    SELECT strftime(origination_date, '%Y-%m') AS cohort,
           (SELECT min(date_diff('month', origination_date, as_of_date)) FROM exposures x
            WHERE x.account_id = a.account_id AND days_past_due >= 90) AS default_age,
           unnest(generate_series(0, date_diff('month', origination_date, DATE '2025-12-31')))::INT
               AS months_on_book
    FROM credit_accounts a
)
SELECT cohort, months_on_book, count(*) AS accounts,
       count(*) FILTER (default_age <= months_on_book) AS defaulted, defaulted / accounts AS default_rate
FROM ages GROUP BY 1, 2
