-- uses: account_events
WITH assignments AS (SELECT account_id, unnest(segments, recursive := true) FROM credit_accounts)
SELECT x.*,
       (SELECT last(new_stage ORDER BY e.as_of_date, stage_event_id) FROM account_events e
        WHERE e.account_id = x.account_id AND e.as_of_date <= x.as_of_date) AS stage,
       (SELECT arg_max(segment_id, effective_from) FROM assignments a
        WHERE a.account_id = x.account_id AND effective_from <= x.as_of_date
          AND x.as_of_date < coalesce(effective_to, DATE 'infinity')) AS segment_id
FROM exposures x
