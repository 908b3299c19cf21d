-- Ten-digit text form of every distinct raw box-score game id.
SELECT raw_game_id, CASE WHEN regexp_matches(regexp_replace(raw_game_id, '\.0$', ''), '^[0-9]{1,9}$')
      THEN lpad(regexp_replace(raw_game_id, '\.0$', ''), 10, '0') ELSE regexp_replace(raw_game_id, '\.0$', '') END AS game_id
FROM (SELECT DISTINCT game_id AS raw_game_id FROM player_box)
