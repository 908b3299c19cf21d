-- Mean and sample deviation of shot distance per player-game, on every shot.
SELECT game_id, game_event_id, player_id,
  avg(shot_distance) OVER w AS distance_mean,
  stddev_samp(shot_distance) OVER w AS distance_std
FROM shots WINDOW w AS (PARTITION BY game_id, player_id)
