-- Starter over bench minutes and points per team-game, dividing by 1 where the bench sum is 0.
WITH s AS (
  SELECT game_id, team_id,
    CAST(coalesce(sum(minutes) FILTER (WHERE unit = 'Starters'), 0) AS DOUBLE) AS sm,
    CAST(coalesce(sum(minutes) FILTER (WHERE unit = 'Bench'), 0) AS DOUBLE) AS bm,
    CAST(coalesce(sum(points) FILTER (WHERE unit = 'Starters'), 0) AS DOUBLE) AS sp,
    CAST(coalesce(sum(points) FILTER (WHERE unit = 'Bench'), 0) AS DOUBLE) AS bp
  FROM lineup_units GROUP BY game_id, team_id)
SELECT game_id, team_id,
  sm / CASE WHEN bm = 0 THEN 1 ELSE bm END AS starter_bench_minutes_ratio,
  sp / CASE WHEN bp = 0 THEN 1 ELSE bp END AS starter_bench_points_ratio
FROM s
