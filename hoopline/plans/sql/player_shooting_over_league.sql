-- Points per season and player beside the league's make rate from the same spots.
WITH s AS (
  SELECT printf('20%02d-%02d', TRY_CAST(substr(game_id, 4, 2) AS INT), (TRY_CAST(substr(game_id, 4, 2) AS INT) + 1) % 100) AS season,
    player_id, CASE WHEN shot_type = '3PT Field Goal' THEN 3 ELSE 2 END AS worth, CASE WHEN shot_made_flag = 1 THEN 1 ELSE 0 END AS made,
    avg(CASE WHEN shot_made_flag = 1 THEN 1.0 ELSE 0.0 END)
      OVER (PARTITION BY substr(game_id, 4, 2), shot_zone_basic, shot_zone_area, shot_type) AS rate
  FROM shots)
SELECT season, player_id, count(*) AS attempts, CAST(sum(worth * made) AS BIGINT) AS points,
  sum(worth * rate) AS expected_points, sum(worth * made) - sum(worth * rate) AS points_over_league
FROM s GROUP BY season, player_id
