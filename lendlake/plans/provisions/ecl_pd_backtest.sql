-- uses: exposure_positions
WITH cohorts AS (
    SELECT as_of_date, segment_id, stage, count(*) AS accounts,
           count(*) FILTER (EXISTS (
               FROM exposures later
               WHERE later.account_id = x.account_id AND later.days_past_due >= 90
                 AND later.as_of_date > x.as_of_date
                 AND later.as_of_date <= last_day(x.as_of_date + INTERVAL 12 MONTH))) AS defaulted
    FROM exposure_positions x
    WHERE as_of_date = last_day(as_of_date) AND as_of_date <= DATE '2024-12-31'
      AND days_past_due < 90 AND segment_id IS NOT NULL AND stage IN ('S1', 'S2')
    GROUP BY as_of_date, segment_id, stage
), predicted AS (
    SELECT *, defaulted / accounts AS observed_rate,
           (SELECT last(pd.pd_value ORDER BY effective_from, entry_id) FROM reference_entries
            WHERE kind = 'pd' AND pd.basis = 'PIT' AND pd.horizon_months = 12
              AND pd.segment_id = c.segment_id AND pd.stage = c.stage
              AND effective_from <= c.as_of_date
              AND c.as_of_date < coalesce(effective_to, DATE 'infinity')) AS predicted_pd
    FROM cohorts c
)
SELECT *, observed_rate / nullif(predicted_pd, 0)::DOUBLE AS ratio FROM predicted
