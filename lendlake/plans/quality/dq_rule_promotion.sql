-- uses: rule_results
WITH RECURSIVE days AS (
    SELECT rule_id, day, bool_and(passed) AS clean FROM rule_results
    WHERE severity = 'WARN' AND day <= DATE '2025-06-30' GROUP BY ALL
), streaks(rule_id, day, length) AS (
    SELECT rule_id, day, 1::BIGINT FROM days WHERE clean
    UNION ALL
    SELECT d.rule_id, d.day, s.length + 1
    FROM streaks s JOIN days d ON d.rule_id = s.rule_id AND d.day = s.day + 1 AND d.clean
)
SELECT rule_id, coalesce(max(length) FILTER (day = DATE '2025-06-30'), 0) AS current_streak,
       coalesce(max(length), 0) AS longest_streak, max(day) FILTER (NOT clean) AS last_failed_on,
       current_streak >= 14 AS promote
FROM days LEFT JOIN streaks USING (rule_id, day) GROUP BY rule_id
