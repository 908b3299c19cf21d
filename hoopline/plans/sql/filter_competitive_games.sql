-- Schedule rows that are neither preseason nor development league.
SELECT * FROM schedule
WHERE substr(game_id, 1, 3) NOT IN ('001', '204') AND season_type_id IS DISTINCT FROM 1
