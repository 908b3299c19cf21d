-- Box-score keys (family, game, player, team) that occur more than once in one file.
SELECT file_name, family,
  CASE WHEN regexp_matches(regexp_replace(game_id, '\.0$', ''), '^[0-9]{1,9}$') THEN lpad(regexp_replace(game_id, '\.0$', ''), 10, '0') ELSE regexp_replace(game_id, '\.0$', '') END AS game_id,
  person_id, team_id, count(*) AS rows
FROM player_box GROUP BY ALL HAVING count(*) > 1
