-- uses: rule_results
WITH rules AS (
    SELECT last(dq_rule ORDER BY effective_from, entry_id) AS declared FROM reference_entries
    WHERE kind = 'dq_rule' AND effective_from <= DATE '2025-06-30'
      AND coalesce(effective_to, DATE 'infinity') > DATE '2025-06-30'
    GROUP BY dq_rule.rule_id
), texts AS (
    SELECT declared.rule_id, unnest([declared.sql_check, declared.sql_metric]) AS text
    FROM rules WHERE declared.enabled
), targets AS (
    SELECT DISTINCT rule_id,
           unnest(regexp_extract_all(lower(text), '\b(?:from|join)\s+([a-z0-9_.]+)', 1)) AS table_name
    FROM texts
), last_runs AS (
    SELECT rule_id, executed_at AS last_run_at, bool_and(passed) AS last_passed
    FROM rule_results GROUP BY rule_id, executed_at, dq_run_id
    QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY executed_at DESC, dq_run_id DESC) = 1
)
SELECT rule_id, table_name,
       if(count(*) OVER (PARTITION BY rule_id) > 1, 'cross_table', 'table') AS kind,
       last_run_at, last_passed
FROM targets LEFT JOIN last_runs USING (rule_id)
