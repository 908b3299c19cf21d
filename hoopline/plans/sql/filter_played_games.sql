-- Schedule rows except those scored 0-0; null scores stay.
SELECT * FROM schedule WHERE NOT (home_score IS NOT DISTINCT FROM 0 AND away_score IS NOT DISTINCT FROM 0)
