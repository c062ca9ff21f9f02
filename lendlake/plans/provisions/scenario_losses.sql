-- uses: proposed_stages, entries_in_force
WITH positions AS (
    SELECT 'recorded' AS staging, *, stage AS priced_stage FROM exposure_positions
    WHERE as_of_date IN (DATE '2025-11-30', DATE '2025-12-31')
    UNION ALL SELECT 'proposed', * FROM proposed_stages
), scenarios AS (
    SELECT s.as_of_date, s.macro_scenario.weight::DOUBLE AS w, unnest(o.macro_overlay)
    FROM entries_in_force s JOIN entries_in_force o
        ON o.as_of_date = s.as_of_date AND o.macro_overlay.scenario_id = s.macro_scenario.scenario_id
), terms AS (
    SELECT staging, x.as_of_date, account_id, x.stage IS DISTINCT FROM priced_stage AS restaged,
           priced_stage AS stage, x.segment_id, w,
           outstanding_principal::DOUBLE + accrued_profit + ccf::DOUBLE * undrawn_commitment AS ead_used,
           CASE WHEN priced_stage IS NULL THEN 'stage' WHEN x.segment_id IS NULL THEN 'segment'
                WHEN pe.pd IS NULL THEN 'pd' WHEN le.lgd IS NULL THEN 'lgd'
                WHEN w IS NULL THEN 'scenario' END AS missing,
           if(missing IS NULL, pe.pd.pd_value::DOUBLE * pd_multiplier, NULL) AS p,
           if(missing IS NULL, le.lgd.lgd_value::DOUBLE * lgd_multiplier, NULL) AS l
    FROM positions x
    LEFT JOIN entries_in_force pe ON pe.as_of_date = x.as_of_date AND pe.pd.basis = 'PIT'
        AND pe.pd.segment_id = x.segment_id AND pe.pd.stage = priced_stage
    LEFT JOIN entries_in_force le ON le.as_of_date = x.as_of_date AND le.lgd.basis = 'PIT'
        AND le.lgd.segment_id = x.segment_id
    LEFT JOIN scenarios s ON s.as_of_date = x.as_of_date AND s.segment_id = x.segment_id
)
SELECT staging, as_of_date, restaged, account_id, stage, segment_id, ead_used,
       sum(w * p) / nullif(sum(w), 0) AS pd_used, sum(w * l) / nullif(sum(w), 0) AS lgd_used,
       sum(w * p * l * ead_used ORDER BY w, p, l) AS ecl_amount, missing
FROM terms GROUP BY ALL
