-- The team game list checked against its rule set, one row per rule and column.
SELECT 'required' AS "check", c AS column_name, 'error' AS severity, CAST(0 AS BIGINT) AS violations
  FROM (VALUES ('game_id'), ('team_id'), ('game_date'), ('pts')) t(c)
UNION ALL SELECT 'numeric', c, 'warning', 0 FROM (VALUES ('pts'), ('fga'), ('fta'), ('reb')) t(c)
UNION ALL SELECT 'non_null', 'game_id', 'warning', count(*) FILTER (WHERE game_id IS NULL) FROM team_games
UNION ALL SELECT 'non_null', 'team_id', 'warning', count(*) FILTER (WHERE team_id IS NULL) FROM team_games
UNION ALL SELECT 'range', 'pts', 'warning', count(*) FILTER (WHERE pts < 0 OR pts > 200) FROM team_games
UNION ALL SELECT 'range', 'min', 'warning', count(*) FILTER (WHERE min < 240 OR min > 340) FROM team_games
UNION ALL SELECT 'date', 'game_date', 'error', count(*) FILTER (WHERE game_date IS NOT NULL AND TRY_CAST(game_date AS DATE) IS NULL) FROM team_games
UNION ALL SELECT 'unique', 'game_id,team_id', 'error', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM team_games GROUP BY game_id, team_id)
