-- uses: scenario_losses
SELECT coalesce(segment_id, 'unassigned') AS segment_id, stage, count(*) AS accounts,
       count(*) FILTER (restaged) AS restaged, count(missing) AS unprovisioned,
       coalesce(sum(ead_used) FILTER (missing IS NULL), 0) AS ead_total,
       coalesce(sum(ecl_amount), 0) AS ecl_total, ecl_total / nullif(ead_total, 0) AS coverage
FROM scenario_losses WHERE staging = 'proposed' GROUP BY 1, 2
