-- Team feature table: four factors, ratings, lineup ratios and rolling form per team-game.
WITH tg AS (
  SELECT * FROM (SELECT DISTINCT * FROM team_games)
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY CAST(min IS NOT NULL AS INT) + CAST(pts IS NOT NULL AS INT) + CAST(fgm IS NOT NULL AS INT) + CAST(fga IS NOT NULL AS INT) + CAST(fg3m IS NOT NULL AS INT) + CAST(fg3a IS NOT NULL AS INT) + CAST(ftm IS NOT NULL AS INT) + CAST(fta IS NOT NULL AS INT) + CAST(oreb IS NOT NULL AS INT) + CAST(dreb IS NOT NULL AS INT) + CAST(reb IS NOT NULL AS INT) + CAST(ast IS NOT NULL AS INT) + CAST(stl IS NOT NULL AS INT) + CAST(blk IS NOT NULL AS INT) + CAST(tov IS NOT NULL AS INT) + CAST(pf IS NOT NULL AS INT) + CAST(plus_minus IS NOT NULL AS INT) DESC, pts DESC NULLS LAST,
    season_id DESC NULLS LAST, team_abbreviation DESC NULLS LAST, team_name DESC NULLS LAST, game_date DESC NULLS LAST, matchup DESC NULLS LAST, wl DESC NULLS LAST, min DESC NULLS LAST, pts DESC NULLS LAST, fgm DESC NULLS LAST, fga DESC NULLS LAST, fg3m DESC NULLS LAST, fg3a DESC NULLS LAST, ftm DESC NULLS LAST, fta DESC NULLS LAST, oreb DESC NULLS LAST, dreb DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST, stl DESC NULLS LAST, blk DESC NULLS LAST, tov DESC NULLS LAST, pf DESC NULLS LAST, plus_minus DESC NULLS LAST) = 1),
z AS (SELECT game_id, team_id, matchup, wl, coalesce(min, 0) AS min, coalesce(pts, 0) AS pts, coalesce(fgm, 0) AS fgm, coalesce(fga, 0) AS fga, coalesce(fg3m, 0) AS fg3m, coalesce(fg3a, 0) AS fg3a, coalesce(ftm, 0) AS ftm, coalesce(fta, 0) AS fta, coalesce(oreb, 0) AS oreb, coalesce(dreb, 0) AS dreb, coalesce(reb, 0) AS reb, coalesce(ast, 0) AS ast, coalesce(stl, 0) AS stl, coalesce(blk, 0) AS blk, coalesce(tov, 0) AS tov, coalesce(pf, 0) AS pf, coalesce(plus_minus, 0) AS plus_minus FROM tg),
r AS (SELECT tg.game_id, tg.team_id, tg.pts, tg.reb, tg.ast, tg.stl, tg.blk, tg.tov,
    tg.fgm / nullif(tg.fga, 0) AS fg_pct, tg.fg3m / nullif(tg.fg3a, 0) AS fg3_pct, tg.ftm / nullif(tg.fta, 0) AS ft_pct,
    z.pts / (CASE WHEN (2 * (z.fga + 0.44 * z.fta)) = 0 THEN 1 ELSE (2 * (z.fga + 0.44 * z.fta)) END) AS ts_pct, (z.fgm + 0.5 * z.fg3m) / (CASE WHEN (z.fga) = 0 THEN 1 ELSE (z.fga) END) AS efg_pct,
    48 * (z.fga + 0.44 * z.fta + z.tov - z.oreb) / (CASE WHEN (2 * z.min / 5) = 0 THEN 1 ELSE (2 * z.min / 5) END) AS pace
  FROM tg JOIN z USING (game_id, team_id)),
s AS (
  SELECT game_id, team_id,
    CAST(coalesce(sum(minutes) FILTER (WHERE unit = 'Starters'), 0) AS DOUBLE) AS sm,
    CAST(coalesce(sum(minutes) FILTER (WHERE unit = 'Bench'), 0) AS DOUBLE) AS bm,
    CAST(coalesce(sum(points) FILTER (WHERE unit = 'Starters'), 0) AS DOUBLE) AS sp,
    CAST(coalesce(sum(points) FILTER (WHERE unit = 'Bench'), 0) AS DOUBLE) AS bp
  FROM lineup_units GROUP BY game_id, team_id),
lr AS (SELECT game_id, team_id, sm / CASE WHEN bm = 0 THEN 1 ELSE bm END AS starter_bench_minutes_ratio,
    sp / CASE WHEN bp = 0 THEN 1 ELSE bp END AS starter_bench_points_ratio FROM s),
rr AS (SELECT game_id, team_id,
  coalesce(avg(coalesce(pts, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS points_rolling_3,
  coalesce(stddev_samp(coalesce(pts, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS points_rolling_3_std,
  coalesce(avg(coalesce(pts, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS points_rolling_5,
  coalesce(stddev_samp(coalesce(pts, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS points_rolling_5_std,
  coalesce(avg(coalesce(pts, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS points_rolling_10,
  coalesce(stddev_samp(coalesce(pts, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS points_rolling_10_std,
  coalesce(avg(coalesce(reb, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS rebounds_rolling_3,
  coalesce(stddev_samp(coalesce(reb, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS rebounds_rolling_3_std,
  coalesce(avg(coalesce(reb, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS rebounds_rolling_5,
  coalesce(stddev_samp(coalesce(reb, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS rebounds_rolling_5_std,
  coalesce(avg(coalesce(reb, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS rebounds_rolling_10,
  coalesce(stddev_samp(coalesce(reb, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS rebounds_rolling_10_std,
  coalesce(avg(coalesce(ast, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS assists_rolling_3,
  coalesce(stddev_samp(coalesce(ast, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS assists_rolling_3_std,
  coalesce(avg(coalesce(ast, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS assists_rolling_5,
  coalesce(stddev_samp(coalesce(ast, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS assists_rolling_5_std,
  coalesce(avg(coalesce(ast, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS assists_rolling_10,
  coalesce(stddev_samp(coalesce(ast, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS assists_rolling_10_std,
  coalesce(avg(coalesce(stl, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS steals_rolling_3,
  coalesce(stddev_samp(coalesce(stl, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS steals_rolling_3_std,
  coalesce(avg(coalesce(stl, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS steals_rolling_5,
  coalesce(stddev_samp(coalesce(stl, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS steals_rolling_5_std,
  coalesce(avg(coalesce(stl, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS steals_rolling_10,
  coalesce(stddev_samp(coalesce(stl, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS steals_rolling_10_std,
  coalesce(avg(coalesce(blk, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS blocks_rolling_3,
  coalesce(stddev_samp(coalesce(blk, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS blocks_rolling_3_std,
  coalesce(avg(coalesce(blk, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS blocks_rolling_5,
  coalesce(stddev_samp(coalesce(blk, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS blocks_rolling_5_std,
  coalesce(avg(coalesce(blk, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS blocks_rolling_10,
  coalesce(stddev_samp(coalesce(blk, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS blocks_rolling_10_std,
  coalesce(avg(coalesce(tov, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS turnovers_rolling_3,
  coalesce(stddev_samp(coalesce(tov, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS turnovers_rolling_3_std,
  coalesce(avg(coalesce(tov, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS turnovers_rolling_5,
  coalesce(stddev_samp(coalesce(tov, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS turnovers_rolling_5_std,
  coalesce(avg(coalesce(tov, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS turnovers_rolling_10,
  coalesce(stddev_samp(coalesce(tov, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS turnovers_rolling_10_std,
  coalesce(avg(coalesce(fg_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS fg_pct_rolling_3,
  coalesce(stddev_samp(coalesce(fg_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS fg_pct_rolling_3_std,
  coalesce(avg(coalesce(fg_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS fg_pct_rolling_5,
  coalesce(stddev_samp(coalesce(fg_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS fg_pct_rolling_5_std,
  coalesce(avg(coalesce(fg_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS fg_pct_rolling_10,
  coalesce(stddev_samp(coalesce(fg_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS fg_pct_rolling_10_std,
  coalesce(avg(coalesce(fg3_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS fg3_pct_rolling_3,
  coalesce(stddev_samp(coalesce(fg3_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS fg3_pct_rolling_3_std,
  coalesce(avg(coalesce(fg3_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS fg3_pct_rolling_5,
  coalesce(stddev_samp(coalesce(fg3_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS fg3_pct_rolling_5_std,
  coalesce(avg(coalesce(fg3_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS fg3_pct_rolling_10,
  coalesce(stddev_samp(coalesce(fg3_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS fg3_pct_rolling_10_std,
  coalesce(avg(coalesce(ft_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS ft_pct_rolling_3,
  coalesce(stddev_samp(coalesce(ft_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS ft_pct_rolling_3_std,
  coalesce(avg(coalesce(ft_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS ft_pct_rolling_5,
  coalesce(stddev_samp(coalesce(ft_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS ft_pct_rolling_5_std,
  coalesce(avg(coalesce(ft_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS ft_pct_rolling_10,
  coalesce(stddev_samp(coalesce(ft_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS ft_pct_rolling_10_std,
  coalesce(avg(coalesce(ts_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS ts_pct_rolling_3,
  coalesce(stddev_samp(coalesce(ts_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS ts_pct_rolling_3_std,
  coalesce(avg(coalesce(ts_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS ts_pct_rolling_5,
  coalesce(stddev_samp(coalesce(ts_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS ts_pct_rolling_5_std,
  coalesce(avg(coalesce(ts_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS ts_pct_rolling_10,
  coalesce(stddev_samp(coalesce(ts_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS ts_pct_rolling_10_std,
  coalesce(avg(coalesce(efg_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS efg_pct_rolling_3,
  coalesce(stddev_samp(coalesce(efg_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS efg_pct_rolling_3_std,
  coalesce(avg(coalesce(efg_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS efg_pct_rolling_5,
  coalesce(stddev_samp(coalesce(efg_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS efg_pct_rolling_5_std,
  coalesce(avg(coalesce(efg_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS efg_pct_rolling_10,
  coalesce(stddev_samp(coalesce(efg_pct, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS efg_pct_rolling_10_std,
  coalesce(avg(coalesce(pace, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS pace_rolling_3,
  coalesce(stddev_samp(coalesce(pace, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0.0) AS pace_rolling_3_std,
  coalesce(avg(coalesce(pace, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS pace_rolling_5,
  coalesce(stddev_samp(coalesce(pace, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS pace_rolling_5_std,
  coalesce(avg(coalesce(pace, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS pace_rolling_10,
  coalesce(stddev_samp(coalesce(pace, 0)) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS pace_rolling_10_std
  FROM r)
SELECT tg.game_id, tg.team_id, tg.team_abbreviation, tg.min AS total_game_minutes,
  z.pts / (CASE WHEN (2 * (z.fga + 0.44 * z.fta)) = 0 THEN 1 ELSE (2 * (z.fga + 0.44 * z.fta)) END) AS ts_pct, (z.fgm + 0.5 * z.fg3m) / (CASE WHEN (z.fga) = 0 THEN 1 ELSE (z.fga) END) AS efg_pct,
  z.tov / (CASE WHEN (z.fga + 0.44 * z.fta + z.tov) = 0 THEN 1 ELSE (z.fga + 0.44 * z.fta + z.tov) END) AS tov_pct,
  48 * (z.fga + 0.44 * z.fta + z.tov - z.oreb) / (CASE WHEN (2 * z.min / 5) = 0 THEN 1 ELSE (2 * z.min / 5) END) AS pace,
  100 * z.pts / (CASE WHEN (z.fga + 0.44 * z.fta + z.tov - z.oreb) = 0 THEN 1 ELSE (z.fga + 0.44 * z.fta + z.tov - z.oreb) END) AS off_rating,
  100 * z.pts / (CASE WHEN (z.fga + 0.44 * z.fta + z.tov - z.oreb) = 0 THEN 1 ELSE (z.fga + 0.44 * z.fta + z.tov - z.oreb) END) AS def_rating, 0.0 AS net_rating,
  lr.starter_bench_minutes_ratio, rr.* EXCLUDE (game_id, team_id)
FROM tg JOIN z USING (game_id, team_id) LEFT JOIN lr USING (game_id, team_id) JOIN rr USING (game_id, team_id)
