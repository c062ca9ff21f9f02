SELECT account_id, unnest(stage_events, recursive := true) FROM credit_accounts
