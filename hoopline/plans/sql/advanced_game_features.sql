-- One row per game of the player rows with shot, lineup, flow and matchup blocks, gaps filled.
WITH games AS (
  SELECT DISTINCT CASE WHEN regexp_matches(regexp_replace(game_id, '\.0$', ''), '^[0-9]{1,9}$')
      THEN lpad(regexp_replace(game_id, '\.0$', ''), 10, '0') ELSE regexp_replace(game_id, '\.0$', '') END AS game_id FROM player_box
  WHERE game_id IS NOT NULL AND person_id IS NOT NULL AND team_id IS NOT NULL),
sq AS (SELECT game_id, avg(shot_distance) AS avg_shot_distance,
    avg(shot_made_flag * (1 + 0.5 * CASE WHEN shot_distance > 23.75 THEN 1 ELSE 0 END)) AS shot_quality FROM shots GROUP BY game_id),
zm AS (SELECT game_id,
  nullif(count(*) FILTER (WHERE shot_zone_basic = 'In The Paint (Non-RA)'), 0) / count(*) AS paint_share,
  nullif(count(*) FILTER (WHERE shot_zone_basic = 'Mid-Range'), 0) / count(*) AS mid_range_share,
  nullif(count(*) FILTER (WHERE shot_zone_basic IN ('Left Corner 3', 'Right Corner 3')), 0) / count(*) AS corner_3_share
FROM shots GROUP BY game_id),
s AS (
  SELECT game_id, team_id,
    CAST(coalesce(sum(minutes) FILTER (WHERE unit = 'Starters'), 0) AS DOUBLE) AS sm,
    CAST(coalesce(sum(minutes) FILTER (WHERE unit = 'Bench'), 0) AS DOUBLE) AS bm,
    CAST(coalesce(sum(points) FILTER (WHERE unit = 'Starters'), 0) AS DOUBLE) AS sp,
    CAST(coalesce(sum(points) FILTER (WHERE unit = 'Bench'), 0) AS DOUBLE) AS bp
  FROM lineup_units GROUP BY game_id, team_id),
lim AS (SELECT game_id, avg(sp - bp) AS starter_bench_points_diff FROM s GROUP BY game_id),
latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM play_events)
  QUALIFY row_number() OVER (PARTITION BY game_id, event_num ORDER BY ingested_at DESC,
    period DESC, clock DESC, event_type DESC, action_text DESC, team_id DESC NULLS LAST, player1_id DESC NULLS LAST,
    player2_id DESC NULLS LAST, player3_id DESC NULLS LAST, score DESC NULLS LAST, score_margin DESC NULLS LAST,
    team_leading DESC NULLS LAST) = 1),
m AS (SELECT game_id, CASE WHEN trim(score_margin) = 'TIE' THEN 0
        WHEN regexp_matches(trim(score_margin), '^[+-]?[0-9]+$') THEN CAST(trim(score_margin) AS BIGINT) END AS v
      FROM latest),
msg AS (SELECT game_id, max(v) AS max_lead, min(v) AS min_lead, stddev_samp(v) AS lead_volatility FROM m GROUP BY game_id),
c AS (SELECT game_id,
  CASE WHEN coalesce(team_leading <> lag(team_leading) OVER (PARTITION BY game_id ORDER BY event_num), true) THEN 1 ELSE 0 END AS chg
  FROM latest),
lc AS (SELECT game_id, CAST(CASE WHEN count(*) > 1 THEN sum(chg) ELSE 0 END AS BIGINT) AS lead_changes FROM c GROUP BY game_id),
ma AS (SELECT game_id, avg(player_points - 2 * matchup_field_goals_made) AS points_over_expected,
    avg(player_points / (matchup_field_goals_attempted + 0.1)) AS points_per_attempt FROM matchups GROUP BY game_id),
j AS (SELECT g.game_id, avg_shot_distance, shot_quality, paint_share, mid_range_share, corner_3_share, starter_bench_points_diff,
    coalesce(max_lead, 0) AS max_lead, coalesce(min_lead, 0) AS min_lead, coalesce(lead_volatility, 0.0) AS lead_volatility,
    coalesce(lead_changes, 0) AS lead_changes, points_over_expected, points_per_attempt
  FROM games g LEFT JOIN sq USING (game_id) LEFT JOIN zm USING (game_id) LEFT JOIN lim USING (game_id)
  LEFT JOIN msg USING (game_id) LEFT JOIN lc USING (game_id) LEFT JOIN ma USING (game_id))
SELECT game_id, coalesce(avg_shot_distance, avg(avg_shot_distance) OVER ()) AS avg_shot_distance,
  coalesce(shot_quality, avg(shot_quality) OVER ()) AS shot_quality, coalesce(paint_share, avg(paint_share) OVER ()) AS paint_share,
  coalesce(mid_range_share, avg(mid_range_share) OVER ()) AS mid_range_share, coalesce(corner_3_share, avg(corner_3_share) OVER ()) AS corner_3_share,
  coalesce(starter_bench_points_diff, avg(starter_bench_points_diff) OVER ()) AS starter_bench_points_diff,
  max_lead, min_lead, lead_volatility, lead_changes,
  coalesce(points_over_expected, avg(points_over_expected) OVER ()) AS points_over_expected,
  coalesce(points_per_attempt, avg(points_per_attempt) OVER ()) AS points_per_attempt
FROM j
