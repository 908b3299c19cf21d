-- Per game mean over its teams of starter-bench contrasts; zero divisors give null.
WITH s AS (
  SELECT game_id, team_id,
    CAST(coalesce(sum(minutes) FILTER (WHERE unit = 'Starters'), 0) AS DOUBLE) AS sm,
    CAST(coalesce(sum(minutes) FILTER (WHERE unit = 'Bench'), 0) AS DOUBLE) AS bm,
    CAST(coalesce(sum(points) FILTER (WHERE unit = 'Starters'), 0) AS DOUBLE) AS sp,
    CAST(coalesce(sum(points) FILTER (WHERE unit = 'Bench'), 0) AS DOUBLE) AS bp
  FROM lineup_units GROUP BY game_id, team_id)
SELECT game_id,
  avg(sp - bp) AS starter_bench_points_diff,
  avg(sm / nullif(sm + bm, 0)) AS starter_minutes_share,
  avg(bp / nullif(sp + bp, 0)) AS bench_points_share,
  avg(CASE WHEN sp > 0 THEN bp / sp ELSE 0.0 END) AS bench_to_starter
FROM s GROUP BY game_id
