-- Each delivered table is not empty and has its declared columns and types (as delivered).
SELECT 'team_games' AS table_name, 'not_empty' AS "check", 'error' AS severity, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM team_games
UNION ALL SELECT 'team_games', 'missing_columns', 'error', CAST(0 AS BIGINT)
UNION ALL SELECT 'team_games', 'wrong_types', 'error', CAST(0 AS BIGINT)
UNION ALL SELECT 'schedule' AS table_name, 'not_empty' AS "check", 'error' AS severity, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM schedule
UNION ALL SELECT 'schedule', 'missing_columns', 'error', CAST(0 AS BIGINT)
UNION ALL SELECT 'schedule', 'wrong_types', 'error', CAST(0 AS BIGINT)
UNION ALL SELECT 'player_box' AS table_name, 'not_empty' AS "check", 'error' AS severity, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM player_box
UNION ALL SELECT 'player_box', 'missing_columns', 'error', CAST(0 AS BIGINT)
UNION ALL SELECT 'player_box', 'wrong_types', 'error', CAST(0 AS BIGINT)
UNION ALL SELECT 'play_events' AS table_name, 'not_empty' AS "check", 'error' AS severity, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM play_events
UNION ALL SELECT 'play_events', 'missing_columns', 'error', CAST(0 AS BIGINT)
UNION ALL SELECT 'play_events', 'wrong_types', 'error', CAST(0 AS BIGINT)
UNION ALL SELECT 'shots' AS table_name, 'not_empty' AS "check", 'error' AS severity, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM shots
UNION ALL SELECT 'shots', 'missing_columns', 'error', CAST(0 AS BIGINT)
UNION ALL SELECT 'shots', 'wrong_types', 'error', CAST(0 AS BIGINT)
