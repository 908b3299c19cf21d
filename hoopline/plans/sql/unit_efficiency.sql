-- Starter and bench unit rates; zero or null divisors give null.
SELECT game_id, team_id, unit,
  points / nullif(field_goals_attempted + 0.44 * free_throws_attempted, 0) AS pts_per_tsa,
  points / nullif(2 * (field_goals_attempted + 0.44 * free_throws_attempted), 0) AS ts_pct,
  assists / nullif(field_goals_attempted + 0.44 * free_throws_attempted + turnovers, 0) AS ast_rate,
  turnovers / nullif(field_goals_attempted + 0.44 * free_throws_attempted + turnovers, 0) AS tov_rate,
  (field_goals_attempted + 0.44 * free_throws_attempted + turnovers) / nullif(minutes, 0) AS plays_per_min,
  rebounds_offensive / nullif(rebounds_offensive + rebounds_defensive, 0) AS oreb_share
FROM lineup_units WHERE unit IN ('Starters', 'Bench')
