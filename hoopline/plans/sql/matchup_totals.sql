-- Per game and offensive player: matchup sums and ratios (0 unless the divisor is positive).
WITH s AS (
  SELECT game_id, off_player_id,
    coalesce(sum(CASE WHEN regexp_matches(trim(matchup_min), '^[0-9]+:[0-9]{1,2}$')
      THEN CAST(split_part(trim(matchup_min), ':', 1) AS DOUBLE) + CAST(split_part(trim(matchup_min), ':', 2) AS DOUBLE) / 60.0
      WHEN regexp_matches(trim(matchup_min), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(matchup_min) AS DOUBLE) END), 0) AS matchup_minutes,
    coalesce(sum(partial_possessions), 0) AS partial_possessions,
    CAST(coalesce(sum(switches_on), 0) AS BIGINT) AS switches_on,
    CAST(coalesce(sum(player_points), 0) AS BIGINT) AS player_points,
    CAST(coalesce(sum(team_points), 0) AS BIGINT) AS team_points,
    CAST(coalesce(sum(matchup_assists), 0) AS BIGINT) AS matchup_assists,
    CAST(coalesce(sum(matchup_potential_assists), 0) AS BIGINT) AS matchup_potential_assists,
    CAST(coalesce(sum(matchup_field_goals_made), 0) AS BIGINT) AS matchup_field_goals_made,
    CAST(coalesce(sum(matchup_field_goals_attempted), 0) AS BIGINT) AS matchup_field_goals_attempted,
    CAST(coalesce(sum(matchup_three_pointers_made), 0) AS BIGINT) AS matchup_three_pointers_made,
    CAST(coalesce(sum(matchup_three_pointers_attempted), 0) AS BIGINT) AS matchup_three_pointers_attempted,
    CAST(coalesce(sum(matchup_blocks), 0) AS BIGINT) AS matchup_blocks,
    CAST(coalesce(sum(help_blocks), 0) AS BIGINT) AS help_blocks,
    CAST(coalesce(sum(matchup_turnovers), 0) AS BIGINT) AS matchup_turnovers,
    CAST(coalesce(sum(shooting_fouls), 0) AS BIGINT) AS shooting_fouls
  FROM matchups GROUP BY game_id, off_player_id)
SELECT *,
  CASE WHEN matchup_field_goals_attempted > 0 THEN matchup_field_goals_made / matchup_field_goals_attempted ELSE 0.0 END AS fg_pct,
  CASE WHEN matchup_three_pointers_attempted > 0 THEN matchup_three_pointers_made / matchup_three_pointers_attempted ELSE 0.0 END AS fg3_pct,
  CASE WHEN matchup_potential_assists > 0 THEN matchup_assists / matchup_potential_assists ELSE 0.0 END AS ast_ratio,
  CASE WHEN partial_possessions > 0 THEN player_points / partial_possessions ELSE 0.0 END AS points_per_possession,
  CASE WHEN partial_possessions > 0 THEN matchup_blocks / partial_possessions ELSE 0.0 END AS blocks_per_possession,
  CASE WHEN partial_possessions > 0 THEN matchup_turnovers / partial_possessions ELSE 0.0 END AS turnovers_per_possession,
  CASE WHEN partial_possessions > 0 THEN shooting_fouls / partial_possessions ELSE 0.0 END AS fouls_per_possession
FROM s
