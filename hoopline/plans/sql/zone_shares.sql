-- Share of the player-game's shots in each zone, on every shot.
SELECT game_id, game_event_id, player_id,
  coalesce(count(*) FILTER (WHERE shot_zone_basic = 'Restricted Area') OVER w / count(*) OVER w, 0.0) AS zone_share_restricted_area,
  coalesce(count(*) FILTER (WHERE shot_zone_basic = 'In The Paint (Non-RA)') OVER w / count(*) OVER w, 0.0) AS zone_share_in_the_paint_non_ra,
  coalesce(count(*) FILTER (WHERE shot_zone_basic = 'Mid-Range') OVER w / count(*) OVER w, 0.0) AS zone_share_mid_range,
  coalesce(count(*) FILTER (WHERE shot_zone_basic = 'Left Corner 3') OVER w / count(*) OVER w, 0.0) AS zone_share_left_corner_3,
  coalesce(count(*) FILTER (WHERE shot_zone_basic = 'Right Corner 3') OVER w / count(*) OVER w, 0.0) AS zone_share_right_corner_3,
  coalesce(count(*) FILTER (WHERE shot_zone_basic = 'Above the Break 3') OVER w / count(*) OVER w, 0.0) AS zone_share_above_the_break_3,
  coalesce(count(*) FILTER (WHERE shot_zone_basic = 'Backcourt') OVER w / count(*) OVER w, 0.0) AS zone_share_backcourt
FROM shots WINDOW w AS (PARTITION BY game_id, player_id)
