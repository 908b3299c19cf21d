-- Make and effective make rate per player-game and distance bin; empty bins stay null.
WITH b AS (SELECT *, CASE WHEN shot_distance > 0 AND shot_distance <= 5 THEN '0-5'
  WHEN shot_distance > 5 AND shot_distance <= 10 THEN '5-10'
  WHEN shot_distance > 10 AND shot_distance <= 15 THEN '10-15'
  WHEN shot_distance > 15 AND shot_distance <= 20 THEN '15-20'
  WHEN shot_distance > 20 AND shot_distance <= 25 THEN '20-25'
  WHEN shot_distance > 25 AND shot_distance <= 30 THEN '25-30'
  WHEN shot_distance > 30 THEN '30+' END AS bin FROM shots)
SELECT game_id, player_id,
  avg(shot_made_flag) FILTER (WHERE bin = '0-5') AS fg_pct_0_5,
  avg(shot_made_flag * (1 + 0.5 * CASE WHEN shot_type = '3PT Field Goal' THEN 1 ELSE 0 END)) FILTER (WHERE bin = '0-5') AS efg_pct_0_5,
  avg(shot_made_flag) FILTER (WHERE bin = '5-10') AS fg_pct_5_10,
  avg(shot_made_flag * (1 + 0.5 * CASE WHEN shot_type = '3PT Field Goal' THEN 1 ELSE 0 END)) FILTER (WHERE bin = '5-10') AS efg_pct_5_10,
  avg(shot_made_flag) FILTER (WHERE bin = '10-15') AS fg_pct_10_15,
  avg(shot_made_flag * (1 + 0.5 * CASE WHEN shot_type = '3PT Field Goal' THEN 1 ELSE 0 END)) FILTER (WHERE bin = '10-15') AS efg_pct_10_15,
  avg(shot_made_flag) FILTER (WHERE bin = '15-20') AS fg_pct_15_20,
  avg(shot_made_flag * (1 + 0.5 * CASE WHEN shot_type = '3PT Field Goal' THEN 1 ELSE 0 END)) FILTER (WHERE bin = '15-20') AS efg_pct_15_20,
  avg(shot_made_flag) FILTER (WHERE bin = '20-25') AS fg_pct_20_25,
  avg(shot_made_flag * (1 + 0.5 * CASE WHEN shot_type = '3PT Field Goal' THEN 1 ELSE 0 END)) FILTER (WHERE bin = '20-25') AS efg_pct_20_25,
  avg(shot_made_flag) FILTER (WHERE bin = '25-30') AS fg_pct_25_30,
  avg(shot_made_flag * (1 + 0.5 * CASE WHEN shot_type = '3PT Field Goal' THEN 1 ELSE 0 END)) FILTER (WHERE bin = '25-30') AS efg_pct_25_30,
  avg(shot_made_flag) FILTER (WHERE bin = '30+') AS fg_pct_30_plus,
  avg(shot_made_flag * (1 + 0.5 * CASE WHEN shot_type = '3PT Field Goal' THEN 1 ELSE 0 END)) FILTER (WHERE bin = '30+') AS efg_pct_30_plus
FROM b WHERE bin IS NOT NULL GROUP BY game_id, player_id
