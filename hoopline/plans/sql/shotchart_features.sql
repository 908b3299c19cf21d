-- Every shot with its distance bin, zone shares, distance stats and bin efficiency of its player-game.
WITH s AS (SELECT *, CASE WHEN shot_distance > 0 AND shot_distance <= 5 THEN '0-5'
  WHEN shot_distance > 5 AND shot_distance <= 10 THEN '5-10'
  WHEN shot_distance > 10 AND shot_distance <= 15 THEN '10-15'
  WHEN shot_distance > 15 AND shot_distance <= 20 THEN '15-20'
  WHEN shot_distance > 20 AND shot_distance <= 25 THEN '20-25'
  WHEN shot_distance > 25 AND shot_distance <= 30 THEN '25-30'
  WHEN shot_distance > 30 THEN '30+' END AS distance_bin, ln(1 + shot_distance) AS log_distance,
    CASE WHEN shot_distance > 35 THEN 35 ELSE shot_distance END AS distance_capped FROM shots)
SELECT game_id, game_event_id, player_id, distance_bin, log_distance, distance_capped,
  coalesce(count(*) FILTER (WHERE shot_zone_basic = 'Restricted Area') OVER w / count(*) OVER w, 0.0) AS zone_share_restricted_area,
  coalesce(count(*) FILTER (WHERE shot_zone_basic = 'In The Paint (Non-RA)') OVER w / count(*) OVER w, 0.0) AS zone_share_in_the_paint_non_ra,
  coalesce(count(*) FILTER (WHERE shot_zone_basic = 'Mid-Range') OVER w / count(*) OVER w, 0.0) AS zone_share_mid_range,
  coalesce(count(*) FILTER (WHERE shot_zone_basic = 'Left Corner 3') OVER w / count(*) OVER w, 0.0) AS zone_share_left_corner_3,
  coalesce(count(*) FILTER (WHERE shot_zone_basic = 'Right Corner 3') OVER w / count(*) OVER w, 0.0) AS zone_share_right_corner_3,
  coalesce(count(*) FILTER (WHERE shot_zone_basic = 'Above the Break 3') OVER w / count(*) OVER w, 0.0) AS zone_share_above_the_break_3,
  coalesce(count(*) FILTER (WHERE shot_zone_basic = 'Backcourt') OVER w / count(*) OVER w, 0.0) AS zone_share_backcourt,
  avg(shot_distance) OVER w AS distance_mean, stddev_samp(shot_distance) OVER w AS distance_std,
  avg(shot_made_flag) FILTER (WHERE distance_bin = '0-5') OVER w AS fg_pct_0_5,
  avg(shot_made_flag * (1 + 0.5 * CASE WHEN shot_type = '3PT Field Goal' THEN 1 ELSE 0 END)) FILTER (WHERE distance_bin = '0-5') OVER w AS efg_pct_0_5,
  avg(shot_made_flag) FILTER (WHERE distance_bin = '5-10') OVER w AS fg_pct_5_10,
  avg(shot_made_flag * (1 + 0.5 * CASE WHEN shot_type = '3PT Field Goal' THEN 1 ELSE 0 END)) FILTER (WHERE distance_bin = '5-10') OVER w AS efg_pct_5_10,
  avg(shot_made_flag) FILTER (WHERE distance_bin = '10-15') OVER w AS fg_pct_10_15,
  avg(shot_made_flag * (1 + 0.5 * CASE WHEN shot_type = '3PT Field Goal' THEN 1 ELSE 0 END)) FILTER (WHERE distance_bin = '10-15') OVER w AS efg_pct_10_15,
  avg(shot_made_flag) FILTER (WHERE distance_bin = '15-20') OVER w AS fg_pct_15_20,
  avg(shot_made_flag * (1 + 0.5 * CASE WHEN shot_type = '3PT Field Goal' THEN 1 ELSE 0 END)) FILTER (WHERE distance_bin = '15-20') OVER w AS efg_pct_15_20,
  avg(shot_made_flag) FILTER (WHERE distance_bin = '20-25') OVER w AS fg_pct_20_25,
  avg(shot_made_flag * (1 + 0.5 * CASE WHEN shot_type = '3PT Field Goal' THEN 1 ELSE 0 END)) FILTER (WHERE distance_bin = '20-25') OVER w AS efg_pct_20_25,
  avg(shot_made_flag) FILTER (WHERE distance_bin = '25-30') OVER w AS fg_pct_25_30,
  avg(shot_made_flag * (1 + 0.5 * CASE WHEN shot_type = '3PT Field Goal' THEN 1 ELSE 0 END)) FILTER (WHERE distance_bin = '25-30') OVER w AS efg_pct_25_30,
  avg(shot_made_flag) FILTER (WHERE distance_bin = '30+') OVER w AS fg_pct_30_plus,
  avg(shot_made_flag * (1 + 0.5 * CASE WHEN shot_type = '3PT Field Goal' THEN 1 ELSE 0 END)) FILTER (WHERE distance_bin = '30+') OVER w AS efg_pct_30_plus
FROM s WINDOW w AS (PARTITION BY game_id, player_id)
