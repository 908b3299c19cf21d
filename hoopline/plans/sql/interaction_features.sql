-- Rating ratio and rate interactions of each team-game.
WITH tg AS (
  SELECT * FROM (SELECT DISTINCT * FROM team_games)
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY CAST(min IS NOT NULL AS INT) + CAST(pts IS NOT NULL AS INT) + CAST(fgm IS NOT NULL AS INT) + CAST(fga IS NOT NULL AS INT) + CAST(fg3m IS NOT NULL AS INT) + CAST(fg3a IS NOT NULL AS INT) + CAST(ftm IS NOT NULL AS INT) + CAST(fta IS NOT NULL AS INT) + CAST(oreb IS NOT NULL AS INT) + CAST(dreb IS NOT NULL AS INT) + CAST(reb IS NOT NULL AS INT) + CAST(ast IS NOT NULL AS INT) + CAST(stl IS NOT NULL AS INT) + CAST(blk IS NOT NULL AS INT) + CAST(tov IS NOT NULL AS INT) + CAST(pf IS NOT NULL AS INT) + CAST(plus_minus IS NOT NULL AS INT) DESC, pts DESC NULLS LAST,
    season_id DESC NULLS LAST, team_abbreviation DESC NULLS LAST, team_name DESC NULLS LAST, game_date DESC NULLS LAST, matchup DESC NULLS LAST, wl DESC NULLS LAST, min DESC NULLS LAST, pts DESC NULLS LAST, fgm DESC NULLS LAST, fga DESC NULLS LAST, fg3m DESC NULLS LAST, fg3a DESC NULLS LAST, ftm DESC NULLS LAST, fta DESC NULLS LAST, oreb DESC NULLS LAST, dreb DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST, stl DESC NULLS LAST, blk DESC NULLS LAST, tov DESC NULLS LAST, pf DESC NULLS LAST, plus_minus DESC NULLS LAST) = 1),
z AS (SELECT game_id, team_id, matchup, wl, coalesce(min, 0) AS min, coalesce(pts, 0) AS pts, coalesce(fgm, 0) AS fgm, coalesce(fga, 0) AS fga, coalesce(fg3m, 0) AS fg3m, coalesce(fg3a, 0) AS fg3a, coalesce(ftm, 0) AS ftm, coalesce(fta, 0) AS fta, coalesce(oreb, 0) AS oreb, coalesce(dreb, 0) AS dreb, coalesce(reb, 0) AS reb, coalesce(ast, 0) AS ast, coalesce(stl, 0) AS stl, coalesce(blk, 0) AS blk, coalesce(tov, 0) AS tov, coalesce(pf, 0) AS pf, coalesce(plus_minus, 0) AS plus_minus FROM tg),
f AS (SELECT game_id, team_id,
  100 * pts / (CASE WHEN (fga + 0.44 * fta + tov - oreb) = 0 THEN 1 ELSE (fga + 0.44 * fta + tov - oreb) END) AS off_rating,
  48 * (fga + 0.44 * fta + tov - oreb) / (CASE WHEN (2 * min / 5) = 0 THEN 1 ELSE (2 * min / 5) END) AS pace,
  (fgm + 0.5 * fg3m) / (CASE WHEN (fga) = 0 THEN 1 ELSE (fga) END) AS efg_pct,
  tov / (CASE WHEN (fga + 0.44 * fta + tov) = 0 THEN 1 ELSE (fga + 0.44 * fta + tov) END) AS tov_pct,
  pts / (CASE WHEN (2 * (fga + 0.44 * fta)) = 0 THEN 1 ELSE (2 * (fga + 0.44 * fta)) END) AS ts_pct FROM z)
SELECT game_id, team_id, off_rating / nullif(off_rating, 0) AS off_def_ratio, pace * efg_pct AS pace_x_efg,
  tov_pct * ts_pct AS tov_x_ts
FROM f
