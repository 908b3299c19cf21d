-- Per game: mean points over twice the makes and mean points per attempt, every matchup row.
SELECT game_id,
  avg(player_points - 2 * matchup_field_goals_made) AS points_over_expected,
  avg(player_points / (matchup_field_goals_attempted + 0.1)) AS points_per_attempt
FROM matchups GROUP BY game_id
