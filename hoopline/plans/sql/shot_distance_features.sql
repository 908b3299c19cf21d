-- Right-closed distance bins, log distance and distance capped at 35 for every shot.
SELECT game_id, game_event_id, player_id, shot_distance,
  CASE WHEN shot_distance > 0 AND shot_distance <= 5 THEN '0-5'
  WHEN shot_distance > 5 AND shot_distance <= 10 THEN '5-10'
  WHEN shot_distance > 10 AND shot_distance <= 15 THEN '10-15'
  WHEN shot_distance > 15 AND shot_distance <= 20 THEN '15-20'
  WHEN shot_distance > 20 AND shot_distance <= 25 THEN '20-25'
  WHEN shot_distance > 25 AND shot_distance <= 30 THEN '25-30'
  WHEN shot_distance > 30 THEN '30+' END AS distance_bin,
  ln(1 + shot_distance) AS log_distance,
  CASE WHEN shot_distance > 35 THEN 35 ELSE shot_distance END AS distance_capped
FROM shots
