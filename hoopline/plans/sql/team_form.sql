-- Rolling win rate, margin, points and ratings per team over 5 and 10 games.
WITH tg AS (
  SELECT * FROM (SELECT DISTINCT * FROM team_games)
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY CAST(min IS NOT NULL AS INT) + CAST(pts IS NOT NULL AS INT) + CAST(fgm IS NOT NULL AS INT) + CAST(fga IS NOT NULL AS INT) + CAST(fg3m IS NOT NULL AS INT) + CAST(fg3a IS NOT NULL AS INT) + CAST(ftm IS NOT NULL AS INT) + CAST(fta IS NOT NULL AS INT) + CAST(oreb IS NOT NULL AS INT) + CAST(dreb IS NOT NULL AS INT) + CAST(reb IS NOT NULL AS INT) + CAST(ast IS NOT NULL AS INT) + CAST(stl IS NOT NULL AS INT) + CAST(blk IS NOT NULL AS INT) + CAST(tov IS NOT NULL AS INT) + CAST(pf IS NOT NULL AS INT) + CAST(plus_minus IS NOT NULL AS INT) DESC, pts DESC NULLS LAST,
    season_id DESC NULLS LAST, team_abbreviation DESC NULLS LAST, team_name DESC NULLS LAST, game_date DESC NULLS LAST, matchup DESC NULLS LAST, wl DESC NULLS LAST, min DESC NULLS LAST, pts DESC NULLS LAST, fgm DESC NULLS LAST, fga DESC NULLS LAST, fg3m DESC NULLS LAST, fg3a DESC NULLS LAST, ftm DESC NULLS LAST, fta DESC NULLS LAST, oreb DESC NULLS LAST, dreb DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST, stl DESC NULLS LAST, blk DESC NULLS LAST, tov DESC NULLS LAST, pf DESC NULLS LAST, plus_minus DESC NULLS LAST) = 1),
r AS (SELECT *, 100 * coalesce(pts, 0) / (CASE WHEN (coalesce(fga, 0) + 0.44 * coalesce(fta, 0) + coalesce(tov, 0) - coalesce(oreb, 0)) = 0 THEN 1 ELSE (coalesce(fga, 0) + 0.44 * coalesce(fta, 0) + coalesce(tov, 0) - coalesce(oreb, 0)) END) AS r FROM tg)
SELECT game_id, team_id,
  avg(CASE WHEN wl = 'W' THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY team_id ORDER BY TRY_CAST(game_date AS DATE), game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS win_pct_5,
  avg(plus_minus) OVER (PARTITION BY team_id ORDER BY TRY_CAST(game_date AS DATE), game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS point_diff_5,
  avg(pts) OVER (PARTITION BY team_id ORDER BY TRY_CAST(game_date AS DATE), game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS pts_5,
  avg(r) OVER (PARTITION BY team_id ORDER BY TRY_CAST(game_date AS DATE), game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS off_rating_5,
  avg(r) OVER (PARTITION BY team_id ORDER BY TRY_CAST(game_date AS DATE), game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) - avg(r) OVER (PARTITION BY team_id ORDER BY TRY_CAST(game_date AS DATE), game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS net_rating_5,
  avg(CASE WHEN wl = 'W' THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY team_id ORDER BY TRY_CAST(game_date AS DATE), game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS win_pct_10,
  avg(plus_minus) OVER (PARTITION BY team_id ORDER BY TRY_CAST(game_date AS DATE), game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS point_diff_10,
  avg(pts) OVER (PARTITION BY team_id ORDER BY TRY_CAST(game_date AS DATE), game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS pts_10,
  avg(r) OVER (PARTITION BY team_id ORDER BY TRY_CAST(game_date AS DATE), game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS off_rating_10,
  avg(r) OVER (PARTITION BY team_id ORDER BY TRY_CAST(game_date AS DATE), game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) - avg(r) OVER (PARTITION BY team_id ORDER BY TRY_CAST(game_date AS DATE), game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS net_rating_10
FROM r
