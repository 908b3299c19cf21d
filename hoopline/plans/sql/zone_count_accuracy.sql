-- Attempts and make rate per player-game and zone; an empty zone gives 0.
SELECT game_id, player_id,
  CAST(count(*) FILTER (WHERE shot_zone_basic = 'Restricted Area') AS BIGINT) AS attempts_restricted_area,
  coalesce(avg(shot_made_flag) FILTER (WHERE shot_zone_basic = 'Restricted Area'), 0.0) AS make_rate_restricted_area,
  CAST(count(*) FILTER (WHERE shot_zone_basic = 'In The Paint (Non-RA)') AS BIGINT) AS attempts_in_the_paint_non_ra,
  coalesce(avg(shot_made_flag) FILTER (WHERE shot_zone_basic = 'In The Paint (Non-RA)'), 0.0) AS make_rate_in_the_paint_non_ra,
  CAST(count(*) FILTER (WHERE shot_zone_basic = 'Mid-Range') AS BIGINT) AS attempts_mid_range,
  coalesce(avg(shot_made_flag) FILTER (WHERE shot_zone_basic = 'Mid-Range'), 0.0) AS make_rate_mid_range,
  CAST(count(*) FILTER (WHERE shot_zone_basic = 'Left Corner 3') AS BIGINT) AS attempts_left_corner_3,
  coalesce(avg(shot_made_flag) FILTER (WHERE shot_zone_basic = 'Left Corner 3'), 0.0) AS make_rate_left_corner_3,
  CAST(count(*) FILTER (WHERE shot_zone_basic = 'Right Corner 3') AS BIGINT) AS attempts_right_corner_3,
  coalesce(avg(shot_made_flag) FILTER (WHERE shot_zone_basic = 'Right Corner 3'), 0.0) AS make_rate_right_corner_3,
  CAST(count(*) FILTER (WHERE shot_zone_basic = 'Above the Break 3') AS BIGINT) AS attempts_above_the_break_3,
  coalesce(avg(shot_made_flag) FILTER (WHERE shot_zone_basic = 'Above the Break 3'), 0.0) AS make_rate_above_the_break_3,
  CAST(count(*) FILTER (WHERE shot_zone_basic = 'Backcourt') AS BIGINT) AS attempts_backcourt,
  coalesce(avg(shot_made_flag) FILTER (WHERE shot_zone_basic = 'Backcourt'), 0.0) AS make_rate_backcourt
FROM shots GROUP BY game_id, player_id
