-- uses: ecl_parameter_lookup, ecl_provision_run
SELECT s.macro_scenario.scenario_id, p.segment_id, p.stage, count(*) AS accounts,
       s.macro_scenario.weight,
       sum(ead_used * pit_pd * o.macro_overlay.pd_multiplier * pit_lgd * o.macro_overlay.lgd_multiplier)
           AS ecl_if_certain,
       ecl_if_certain * s.macro_scenario.weight AS contribution
FROM ecl_parameter_lookup p JOIN ecl_provision_run USING (account_id)
JOIN entries_in_force o ON o.as_of_date = p.as_of_date AND o.macro_overlay.segment_id = p.segment_id
JOIN entries_in_force s
    ON s.as_of_date = p.as_of_date AND s.macro_scenario.scenario_id = o.macro_overlay.scenario_id
WHERE p.as_of_date = DATE '2025-12-31' AND missing IS NULL
GROUP BY 1, 2, 3, 5
