-- uses: account_events
WITH moves AS (
    SELECT account_id, strftime(as_of_date, '%Y-%m') AS month, new_stage,
           lag(new_stage, 1, 'none') OVER (PARTITION BY account_id
                                           ORDER BY as_of_date, stage_event_id) AS prev_stage
    FROM account_events
)
SELECT month, prev_stage, new_stage, count(*) AS events, count(DISTINCT account_id) AS accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY month, prev_stage) AS share
FROM moves GROUP BY month, prev_stage, new_stage
