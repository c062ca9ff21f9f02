-- uses: exposure_positions, entries_in_force
SELECT x.account_id, x.as_of_date, x.stage, x.segment_id,
       max(p.pd.pd_value) FILTER (p.pd.basis = 'PIT') AS pit_pd,
       max(p.pd.pd_value) FILTER (p.pd.basis = 'TTC') AS ttc_pd,
       max(l.lgd.lgd_value) FILTER (l.lgd.basis = 'PIT') AS pit_lgd,
       max(l.lgd.lgd_value) FILTER (l.lgd.basis = 'TTC') AS ttc_lgd
FROM exposure_positions x
LEFT JOIN entries_in_force p
    ON p.as_of_date = x.as_of_date AND p.pd.segment_id = x.segment_id AND p.pd.stage = x.stage
LEFT JOIN entries_in_force l ON l.as_of_date = x.as_of_date AND l.lgd.segment_id = x.segment_id
GROUP BY 1, 2, 3, 4
