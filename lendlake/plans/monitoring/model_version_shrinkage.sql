WITH daily AS (
    SELECT snapshot_ts::DATE AS day, list_sort(list_distinct(list(model_rule_version))) AS versions
    FROM decision_snapshots GROUP BY 1
)
SELECT d.day, d.versions,
       list_filter(coalesce(p.versions, []), lambda v: NOT list_contains(d.versions, v)) AS dropped,
       coalesce(len(d.versions) < len(p.versions), false) AS shrank
FROM daily d LEFT JOIN daily p ON p.day = d.day - 1
