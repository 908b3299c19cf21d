-- Box-score rows with all three ids present, game id normalised.
SELECT * REPLACE (CASE WHEN regexp_matches(regexp_replace(game_id, '\.0$', ''), '^[0-9]{1,9}$')
      THEN lpad(regexp_replace(game_id, '\.0$', ''), 10, '0') ELSE regexp_replace(game_id, '\.0$', '') END AS game_id) FROM player_box
WHERE game_id IS NOT NULL AND team_id IS NOT NULL AND person_id IS NOT NULL
  AND trim(CASE WHEN regexp_matches(regexp_replace(game_id, '\.0$', ''), '^[0-9]{1,9}$')
      THEN lpad(regexp_replace(game_id, '\.0$', ''), 10, '0') ELSE regexp_replace(game_id, '\.0$', '') END) <> ''
