-- Per game of the player rows: mean distance and distance-weighted make value; games without shots get the mean.
WITH games AS (
  SELECT DISTINCT CASE WHEN regexp_matches(regexp_replace(game_id, '\.0$', ''), '^[0-9]{1,9}$')
      THEN lpad(regexp_replace(game_id, '\.0$', ''), 10, '0') ELSE regexp_replace(game_id, '\.0$', '') END AS game_id FROM player_box
  WHERE game_id IS NOT NULL AND person_id IS NOT NULL AND team_id IS NOT NULL),
per AS (
  SELECT game_id, avg(shot_distance) AS d,
    avg(shot_made_flag * (1 + 0.5 * CASE WHEN shot_distance > 23.75 THEN 1 ELSE 0 END)) AS q
  FROM shots GROUP BY game_id)
SELECT g.game_id, coalesce(per.d, (SELECT avg(d) FROM per)) AS avg_shot_distance,
  coalesce(per.q, (SELECT avg(q) FROM per)) AS shot_quality
FROM games g LEFT JOIN per USING (game_id)
