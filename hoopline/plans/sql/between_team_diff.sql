-- Starter minus bench per team, then the higher team id minus the lower within a game.
WITH e AS (SELECT game_id, team_id, unit,
  points / nullif(field_goals_attempted + 0.44 * free_throws_attempted, 0) AS pts_per_tsa,
  points / nullif(2 * (field_goals_attempted + 0.44 * free_throws_attempted), 0) AS ts_pct,
  assists / nullif(field_goals_attempted + 0.44 * free_throws_attempted + turnovers, 0) AS ast_rate,
  turnovers / nullif(field_goals_attempted + 0.44 * free_throws_attempted + turnovers, 0) AS tov_rate,
  (field_goals_attempted + 0.44 * free_throws_attempted + turnovers) / nullif(minutes, 0) AS plays_per_min,
  rebounds_offensive / nullif(rebounds_offensive + rebounds_defensive, 0) AS oreb_share
FROM lineup_units WHERE unit IN ('Starters', 'Bench')),
t AS (SELECT game_id, team_id,
    max(pts_per_tsa) FILTER (WHERE unit = 'Starters') - max(pts_per_tsa) FILTER (WHERE unit = 'Bench') AS d_pts_per_tsa,
    max(ts_pct) FILTER (WHERE unit = 'Starters') - max(ts_pct) FILTER (WHERE unit = 'Bench') AS d_ts_pct,
    max(ast_rate) FILTER (WHERE unit = 'Starters') - max(ast_rate) FILTER (WHERE unit = 'Bench') AS d_ast_rate,
    max(tov_rate) FILTER (WHERE unit = 'Starters') - max(tov_rate) FILTER (WHERE unit = 'Bench') AS d_tov_rate,
    max(plays_per_min) FILTER (WHERE unit = 'Starters') - max(plays_per_min) FILTER (WHERE unit = 'Bench') AS d_plays_per_min,
    max(oreb_share) FILTER (WHERE unit = 'Starters') - max(oreb_share) FILTER (WHERE unit = 'Bench') AS d_oreb_share
  FROM e GROUP BY game_id, team_id),
r AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY team_id) AS rn FROM t)
SELECT game_id,
  CASE WHEN count(*) = 2 THEN max(d_pts_per_tsa) FILTER (WHERE rn = 2) - max(d_pts_per_tsa) FILTER (WHERE rn = 1) END AS pts_per_tsa_diff,
  CASE WHEN count(*) = 2 THEN max(d_ts_pct) FILTER (WHERE rn = 2) - max(d_ts_pct) FILTER (WHERE rn = 1) END AS ts_pct_diff,
  CASE WHEN count(*) = 2 THEN max(d_ast_rate) FILTER (WHERE rn = 2) - max(d_ast_rate) FILTER (WHERE rn = 1) END AS ast_rate_diff,
  CASE WHEN count(*) = 2 THEN max(d_tov_rate) FILTER (WHERE rn = 2) - max(d_tov_rate) FILTER (WHERE rn = 1) END AS tov_rate_diff,
  CASE WHEN count(*) = 2 THEN max(d_plays_per_min) FILTER (WHERE rn = 2) - max(d_plays_per_min) FILTER (WHERE rn = 1) END AS plays_per_min_diff,
  CASE WHEN count(*) = 2 THEN max(d_oreb_share) FILTER (WHERE rn = 2) - max(d_oreb_share) FILTER (WHERE rn = 1) END AS oreb_share_diff
FROM r GROUP BY game_id
