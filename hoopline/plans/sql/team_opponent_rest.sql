-- Rest days and back-to-back flags of each team and its opponent.
WITH tg AS (
  SELECT * FROM (SELECT DISTINCT * FROM team_games)
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY CAST(min IS NOT NULL AS INT) + CAST(pts IS NOT NULL AS INT) + CAST(fgm IS NOT NULL AS INT) + CAST(fga IS NOT NULL AS INT) + CAST(fg3m IS NOT NULL AS INT) + CAST(fg3a IS NOT NULL AS INT) + CAST(ftm IS NOT NULL AS INT) + CAST(fta IS NOT NULL AS INT) + CAST(oreb IS NOT NULL AS INT) + CAST(dreb IS NOT NULL AS INT) + CAST(reb IS NOT NULL AS INT) + CAST(ast IS NOT NULL AS INT) + CAST(stl IS NOT NULL AS INT) + CAST(blk IS NOT NULL AS INT) + CAST(tov IS NOT NULL AS INT) + CAST(pf IS NOT NULL AS INT) + CAST(plus_minus IS NOT NULL AS INT) DESC, pts DESC NULLS LAST,
    season_id DESC NULLS LAST, team_abbreviation DESC NULLS LAST, team_name DESC NULLS LAST, game_date DESC NULLS LAST, matchup DESC NULLS LAST, wl DESC NULLS LAST, min DESC NULLS LAST, pts DESC NULLS LAST, fgm DESC NULLS LAST, fga DESC NULLS LAST, fg3m DESC NULLS LAST, fg3a DESC NULLS LAST, ftm DESC NULLS LAST, fta DESC NULLS LAST, oreb DESC NULLS LAST, dreb DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST, stl DESC NULLS LAST, blk DESC NULLS LAST, tov DESC NULLS LAST, pf DESC NULLS LAST, plus_minus DESC NULLS LAST) = 1),
r AS (SELECT game_id, team_id,
  CAST(TRY_CAST(game_date AS DATE) - lag(TRY_CAST(game_date AS DATE)) OVER (PARTITION BY team_id ORDER BY TRY_CAST(game_date AS DATE), game_id) AS INT) AS rest_days
  FROM tg),
f AS (SELECT *, CASE WHEN rest_days = 1 THEN 1 ELSE 0 END AS back_to_back FROM r),
n AS (SELECT game_id, count(*) AS n FROM f GROUP BY game_id)
SELECT a.game_id, a.team_id, a.rest_days, a.back_to_back,
  CASE WHEN n.n = 2 THEN b.rest_days END AS opp_rest_days,
  CASE WHEN n.n = 2 THEN b.back_to_back END AS opp_back_to_back,
  a.rest_days - CASE WHEN n.n = 2 THEN b.rest_days END AS rest_advantage
FROM f a JOIN n USING (game_id) LEFT JOIN f b ON a.game_id = b.game_id AND a.team_id <> b.team_id
