-- uses: scenario_losses
SELECT * EXCLUDE (staging, as_of_date, restaged) FROM scenario_losses
WHERE staging = 'recorded' AND as_of_date = DATE '2025-12-31'
