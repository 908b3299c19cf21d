-- Rows whose natural key repeats, every copy counted, per raw feed.
SELECT 'team_games' AS table_name, 'unique_key' AS "check", CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS violations
FROM (SELECT count(*) AS n FROM team_games GROUP BY game_id, team_id)
UNION ALL SELECT 'schedule', 'unique_key', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM schedule GROUP BY game_id)
UNION ALL SELECT 'play_events', 'unique_key', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM play_events GROUP BY game_id, event_num)
UNION ALL SELECT 'matchups', 'unique_key', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM matchups GROUP BY game_id, off_player_id, def_player_id)
UNION ALL SELECT 'player_box', 'unique_key', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM player_box GROUP BY family, CASE WHEN regexp_matches(regexp_replace(game_id, '\.0$', ''), '^[0-9]{1,9}$') THEN lpad(regexp_replace(game_id, '\.0$', ''), 10, '0') ELSE regexp_replace(game_id, '\.0$', '') END, person_id)
