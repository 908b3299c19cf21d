-- The games table: paired team rows full-joined to the latest schedule row by id and written date.
WITH tg AS (
  SELECT * FROM (SELECT DISTINCT * FROM team_games)
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY CAST(min IS NOT NULL AS INT) + CAST(pts IS NOT NULL AS INT) + CAST(fgm IS NOT NULL AS INT) + CAST(fga IS NOT NULL AS INT) + CAST(fg3m IS NOT NULL AS INT) + CAST(fg3a IS NOT NULL AS INT) + CAST(ftm IS NOT NULL AS INT) + CAST(fta IS NOT NULL AS INT) + CAST(oreb IS NOT NULL AS INT) + CAST(dreb IS NOT NULL AS INT) + CAST(reb IS NOT NULL AS INT) + CAST(ast IS NOT NULL AS INT) + CAST(stl IS NOT NULL AS INT) + CAST(blk IS NOT NULL AS INT) + CAST(tov IS NOT NULL AS INT) + CAST(pf IS NOT NULL AS INT) + CAST(plus_minus IS NOT NULL AS INT) DESC, pts DESC NULLS LAST,
    season_id DESC NULLS LAST, team_abbreviation DESC NULLS LAST, team_name DESC NULLS LAST, game_date DESC NULLS LAST, matchup DESC NULLS LAST, wl DESC NULLS LAST, min DESC NULLS LAST, pts DESC NULLS LAST, fgm DESC NULLS LAST, fga DESC NULLS LAST, fg3m DESC NULLS LAST, fg3a DESC NULLS LAST, ftm DESC NULLS LAST, fta DESC NULLS LAST, oreb DESC NULLS LAST, dreb DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST, stl DESC NULLS LAST, blk DESC NULLS LAST, tov DESC NULLS LAST, pf DESC NULLS LAST, plus_minus DESC NULLS LAST) = 1),
h AS (SELECT DISTINCT * FROM tg WHERE contains(matchup, ' vs. ')),
a AS (SELECT DISTINCT * FROM tg WHERE contains(matchup, ' @ ')),
pairs AS (
  SELECT h.game_id, TRY_CAST(h.game_date AS DATE) AS game_date,
    arg_min(struct_pack(hid := h.team_id, aid := a.team_id, habbr := h.team_abbreviation,
      aabbr := a.team_abbreviation, hpts := h.pts, apts := a.pts,
      matchup := h.team_abbreviation || ' vs. ' || a.team_abbreviation), struct_pack(x := h.team_id, y := a.team_id)) AS p
  FROM h JOIN a USING (game_id) GROUP BY 1, 2),
sched AS (
  SELECT game_id, coalesce(
    TRY_CAST(regexp_extract(trim(game_date_est), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ][0-9:.]+.*)?$', 1) AS DATE),
    CAST(try_strptime(nullif(regexp_extract(trim(game_date_est), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( [0-9:.]+)?$', 1), ''), '%m/%d/%Y') AS DATE)) AS game_date, strftime(timezone('America/New_York', TRY_CAST(trim(game_time_utc) AS TIMESTAMPTZ)), '%H:%M') AS tipoff_et, season, season_type_id,
    home_team_id, away_team_id, home_team_abbr, away_team_abbr, home_score, away_score
  FROM schedule QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, game_date_est DESC) = 1),
j AS (
  SELECT coalesce(p.game_id, s.game_id) AS game_id, coalesce(p.game_date, s.game_date) AS game_date,
    s.tipoff_et, s.season, s.season_type_id,
    coalesce(p.p.hid, s.home_team_id) AS home_team_id, coalesce(p.p.aid, s.away_team_id) AS away_team_id,
    coalesce(p.p.habbr, s.home_team_abbr) AS home_team_abbr, coalesce(p.p.aabbr, s.away_team_abbr) AS away_team_abbr,
    coalesce(s.home_score, p.p.hpts) AS home_score, coalesce(s.away_score, p.p.apts) AS away_score,
    p.p.matchup AS matchup
  FROM pairs p FULL JOIN sched s ON p.game_id = s.game_id AND p.game_date IS NOT DISTINCT FROM s.game_date),
games AS (
  SELECT j.game_id, j.game_date, tipoff_et, season, season_type_id, home_team_id, away_team_id,
    home_team_abbr, away_team_abbr, fh.full_team_name AS home_team_name, fa.full_team_name AS away_team_name,
    home_score, away_score, matchup
  FROM j LEFT JOIN franchises fh ON fh.team_id = j.home_team_id LEFT JOIN franchises fa ON fa.team_id = j.away_team_id
  WHERE j.game_id IS NOT NULL)
SELECT * FROM games
