-- Games whose latest schedule row is not postponed, crossed with the three feed families, minus what landed.
WITH latest AS (
  SELECT * FROM schedule QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) = 1),
g AS (SELECT DISTINCT game_id FROM latest WHERE status IS DISTINCT FROM 'Postponed'),
w AS (SELECT game_id, family FROM g CROSS JOIN (VALUES ('traditional'), ('advanced'), ('hustle')) f(family)),
landed AS (SELECT DISTINCT CASE WHEN regexp_matches(regexp_replace(game_id, '\.0$', ''), '^[0-9]{1,9}$') THEN lpad(regexp_replace(game_id, '\.0$', ''), 10, '0') ELSE regexp_replace(game_id, '\.0$', '') END AS game_id, family FROM player_box)
SELECT * FROM w WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.game_id = w.game_id AND l.family = w.family)
