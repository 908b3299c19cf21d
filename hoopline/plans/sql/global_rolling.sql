-- Rolling means over the whole table in one date, game and team order.
WITH tg AS (
  SELECT * FROM (SELECT DISTINCT * FROM team_games)
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY CAST(min IS NOT NULL AS INT) + CAST(pts IS NOT NULL AS INT) + CAST(fgm IS NOT NULL AS INT) + CAST(fga IS NOT NULL AS INT) + CAST(fg3m IS NOT NULL AS INT) + CAST(fg3a IS NOT NULL AS INT) + CAST(ftm IS NOT NULL AS INT) + CAST(fta IS NOT NULL AS INT) + CAST(oreb IS NOT NULL AS INT) + CAST(dreb IS NOT NULL AS INT) + CAST(reb IS NOT NULL AS INT) + CAST(ast IS NOT NULL AS INT) + CAST(stl IS NOT NULL AS INT) + CAST(blk IS NOT NULL AS INT) + CAST(tov IS NOT NULL AS INT) + CAST(pf IS NOT NULL AS INT) + CAST(plus_minus IS NOT NULL AS INT) DESC, pts DESC NULLS LAST,
    season_id DESC NULLS LAST, team_abbreviation DESC NULLS LAST, team_name DESC NULLS LAST, game_date DESC NULLS LAST, matchup DESC NULLS LAST, wl DESC NULLS LAST, min DESC NULLS LAST, pts DESC NULLS LAST, fgm DESC NULLS LAST, fga DESC NULLS LAST, fg3m DESC NULLS LAST, fg3a DESC NULLS LAST, ftm DESC NULLS LAST, fta DESC NULLS LAST, oreb DESC NULLS LAST, dreb DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST, stl DESC NULLS LAST, blk DESC NULLS LAST, tov DESC NULLS LAST, pf DESC NULLS LAST, plus_minus DESC NULLS LAST) = 1)
SELECT *,
  avg(pts) OVER (ORDER BY TRY_CAST(game_date AS DATE), game_id, team_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS pts_rolling_3,
  avg(pts) OVER (ORDER BY TRY_CAST(game_date AS DATE), game_id, team_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS pts_rolling_5,
  avg(fga) OVER (ORDER BY TRY_CAST(game_date AS DATE), game_id, team_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS fga_rolling_3,
  avg(fga) OVER (ORDER BY TRY_CAST(game_date AS DATE), game_id, team_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS fga_rolling_5,
  avg(fg3a) OVER (ORDER BY TRY_CAST(game_date AS DATE), game_id, team_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS fg3a_rolling_3,
  avg(fg3a) OVER (ORDER BY TRY_CAST(game_date AS DATE), game_id, team_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS fg3a_rolling_5,
  avg(fta) OVER (ORDER BY TRY_CAST(game_date AS DATE), game_id, team_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS fta_rolling_3,
  avg(fta) OVER (ORDER BY TRY_CAST(game_date AS DATE), game_id, team_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS fta_rolling_5,
  avg(reb) OVER (ORDER BY TRY_CAST(game_date AS DATE), game_id, team_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS reb_rolling_3,
  avg(reb) OVER (ORDER BY TRY_CAST(game_date AS DATE), game_id, team_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS reb_rolling_5,
  avg(ast) OVER (ORDER BY TRY_CAST(game_date AS DATE), game_id, team_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ast_rolling_3,
  avg(ast) OVER (ORDER BY TRY_CAST(game_date AS DATE), game_id, team_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ast_rolling_5,
  avg(tov) OVER (ORDER BY TRY_CAST(game_date AS DATE), game_id, team_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS tov_rolling_3,
  avg(tov) OVER (ORDER BY TRY_CAST(game_date AS DATE), game_id, team_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS tov_rolling_5
FROM tg
