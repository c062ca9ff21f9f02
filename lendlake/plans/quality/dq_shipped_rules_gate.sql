-- uses: dq_completeness_rules, dq_uniqueness_rules, dq_validity_rules, dq_consistency_rules, dq_timeliness_rules, dq_referential_rules, dq_contract_rules
WITH results AS (
    FROM dq_completeness_rules UNION ALL FROM dq_uniqueness_rules UNION ALL FROM dq_validity_rules
    UNION ALL FROM dq_consistency_rules UNION ALL FROM dq_timeliness_rules
    UNION ALL FROM dq_referential_rules UNION ALL FROM dq_contract_rules
), layered AS (
    SELECT *, replace(split_part(rule_id, '_', 1), 'warehouse', 'cross_db') AS layer FROM results
)
SELECT rule_id, layer, severity, metric_value, if(passed, 'passed', 'failed') AS outcome,
       bool_and(passed OR severity = 'WARN') OVER (PARTITION BY layer) AS published
FROM layered
