SELECT as_of_date, e.*
FROM (SELECT DISTINCT as_of_date FROM exposures) JOIN reference_entries e
    ON effective_from <= as_of_date AND as_of_date < coalesce(effective_to, DATE 'infinity')
WHERE CASE kind WHEN 'pd' THEN pd.stage <> 'S1' OR pd.horizon_months = 12
                WHEN 'lgd' THEN lgd IS NOT NULL
                WHEN 'macro_scenario' THEN macro_scenario IS NOT NULL
                WHEN 'macro_overlay' THEN macro_overlay IS NOT NULL END
QUALIFY row_number() OVER (
    PARTITION BY as_of_date, kind, pd.segment_id, pd.stage, pd.basis, lgd.segment_id, lgd.basis,
                 macro_scenario.scenario_id, macro_overlay.scenario_id, macro_overlay.segment_id
    ORDER BY pd.horizon_months DESC, effective_from DESC, entry_id DESC) = 1
