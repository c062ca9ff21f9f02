-- uses: account_events
SELECT account_id, stage_event_id, as_of_date, new_stage AS current_stage, reason_code
FROM account_events QUALIFY rank() OVER (PARTITION BY account_id ORDER BY as_of_date DESC) = 1
