-- Violations of the settlement tables' invariants.
WITH latest AS (SELECT * FROM odds_pages
  QUALIFY row_number() OVER (PARTITION BY page_date, period, market ORDER BY fetched_at DESC, page_id DESC) = 1),
docs AS (
  SELECT page_id, page_date, period, market, fetched_at, lower(format) AS fmt,
    CASE WHEN lower(format) = 'html'
      THEN nullif(regexp_extract(body, '<script[^>]*id="__NEXT_DATA__"[^>]*>(.*?)</script>', 1, 's'), '')
      ELSE body END AS doc
  FROM latest),
rows AS (
  SELECT *, CASE WHEN json_valid(doc) THEN CASE WHEN fmt = 'html'
      THEN json_extract(doc, '$.props.pageProps.oddsTables[0].oddsTableModel.gameRows')
      ELSE json_extract(doc, '$.pageProps.oddsTables[0].oddsTableModel.gameRows') END END AS gr
  FROM docs),
page_games AS (
  SELECT page_id, page_date, period, market, fetched_at,
    unnest(json_extract(gr, '$[*]')) AS g, generate_subscripts(json_extract(gr, '$[*]'), 1) AS gpos
  FROM rows WHERE json_type(gr) = 'ARRAY'),
named AS (
  SELECT *, TRY_CAST(json_extract_string(g, '$.gameView.gameId') AS BIGINT) AS game_id,
    first(json_extract_string(g, '$.gameView.homeTeam.fullName')) OVER gw AS home_team,
    first(json_extract_string(g, '$.gameView.awayTeam.fullName')) OVER gw AS away_team
  FROM page_games
  WINDOW gw AS (PARTITION BY page_id, TRY_CAST(json_extract_string(g, '$.gameView.gameId') AS BIGINT)
                ORDER BY gpos ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
views AS (
  SELECT page_id, page_date, period, market, fetched_at, game_id, home_team, away_team, gpos,
    unnest(json_extract(g, '$.oddsViews[*]')) AS v, generate_subscripts(json_extract(g, '$.oddsViews[*]'), 1) AS vpos
  FROM named WHERE game_id IS NOT NULL AND json_type(json_extract(g, '$.oddsViews')) = 'ARRAY'),
vals AS (
  SELECT *, json_extract_string(v, '$.sportsbook') AS sportsbook,
    TRY_CAST(json_extract_string(v, '$.currentLine.homeSpread') AS DOUBLE) AS hs,
    TRY_CAST(json_extract_string(v, '$.currentLine.awaySpread') AS DOUBLE) AS as_,
    TRY_CAST(json_extract_string(v, '$.currentLine.homeOdds') AS DOUBLE) AS ho,
    TRY_CAST(json_extract_string(v, '$.currentLine.awayOdds') AS DOUBLE) AS ao,
    TRY_CAST(json_extract_string(v, '$.currentLine.total') AS DOUBLE) AS tot,
    TRY_CAST(json_extract_string(v, '$.currentLine.overOdds') AS DOUBLE) AS oo,
    TRY_CAST(json_extract_string(v, '$.currentLine.underOdds') AS DOUBLE) AS uo
  FROM views WHERE json_type(v) = 'OBJECT'),
kept AS (
  SELECT * FROM vals WHERE sportsbook IS NOT NULL AND CASE market WHEN 'pointspread' THEN hs
    WHEN 'money-line' THEN ho WHEN 'totals' THEN tot END IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY page_id, game_id, sportsbook ORDER BY gpos DESC, vpos DESC) = 1),
quotes AS (
  SELECT page_id, fetched_at, page_date, period, market, game_id, sportsbook, home_team, away_team,
    CASE market WHEN 'pointspread' THEN hs WHEN 'totals' THEN tot END AS home_line,
    CASE market WHEN 'pointspread' THEN as_ WHEN 'totals' THEN tot END AS away_line,
    CAST(trunc(CASE WHEN market = 'totals' THEN oo ELSE ho END) AS BIGINT) AS home_odds,
    CAST(trunc(CASE WHEN market = 'totals' THEN uo ELSE ao END) AS BIGINT) AS away_odds
  FROM kept),
daily AS (
  SELECT game_id, page_date AS game_date,
    arg_min(home_team, struct_pack(f := fetched_at, p := page_id)) AS home_team,
    arg_min(away_team, struct_pack(f := fetched_at, p := page_id)) AS away_team,
    max(away_line) FILTER (WHERE sportsbook = 'northstar' AND period = 'full-game' AND market = 'pointspread') AS spread_away,
    max(home_line) FILTER (WHERE sportsbook = 'northstar' AND period = 'full-game' AND market = 'pointspread') AS spread_home,
    max(home_odds) FILTER (WHERE sportsbook = 'northstar' AND period = 'full-game' AND market = 'pointspread') AS spread_home_odds,
    max(away_odds) FILTER (WHERE sportsbook = 'northstar' AND period = 'full-game' AND market = 'pointspread') AS spread_away_odds,
    max(home_odds) FILTER (WHERE sportsbook = 'northstar' AND period = 'full-game' AND market = 'money-line') AS moneyline_home,
    max(away_odds) FILTER (WHERE sportsbook = 'northstar' AND period = 'full-game' AND market = 'money-line') AS moneyline_away,
    max(home_line) FILTER (WHERE sportsbook = 'northstar' AND period = 'full-game' AND market = 'totals') AS total,
    max(home_odds) FILTER (WHERE sportsbook = 'northstar' AND period = 'full-game' AND market = 'totals') AS total_over_odds,
    max(away_odds) FILTER (WHERE sportsbook = 'northstar' AND period = 'full-game' AND market = 'totals') AS total_under_odds
  FROM quotes GROUP BY game_id, page_date),
tg AS (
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
  WHERE j.game_id IS NOT NULL),
fr AS (SELECT team_id, full_team_name, lower(regexp_replace(full_team_name, '^\s+|\s+$', '', 'g')) AS fn,
    lower(regexp_replace(team_city, '^\s+|\s+$', '', 'g')) AS city, lower(regexp_replace(team_name, '^\s+|\s+$', '', 'g')) AS nick,
    lower(regexp_replace(team_abbrev, '^\s+|\s+$', '', 'g')) AS abbr FROM franchises),
listed AS (SELECT * FROM (VALUES ('kestrel pt. kites', 'kestrel point kites'), ('riverside hts rapids', 'riverside heights rapids'),
    ('port calder', 'port calder mariners')) t(alias, target)),
cand AS (
  SELECT fn AS alias, 0 AS prio, team_id, full_team_name FROM fr
  UNION ALL SELECT city, 1, team_id, full_team_name FROM fr WHERE city IN (SELECT city FROM fr GROUP BY city HAVING count(*) = 1)
  UNION ALL SELECT nick, 2, team_id, full_team_name FROM fr
  UNION ALL SELECT abbr, 3, team_id, full_team_name FROM fr
  UNION ALL SELECT l.alias, 4, fr.team_id, fr.full_team_name FROM listed l JOIN fr ON fr.fn = l.target),
alias_table AS (SELECT alias, arg_min(team_id, struct_pack(p := prio, t := team_id)) AS team_id,
    arg_min(full_team_name, struct_pack(p := prio, t := team_id)) AS full_team_name FROM cand GROUP BY alias),
ids AS (SELECT d.*, h.team_id AS home_team_id, a.team_id AS away_team_id FROM daily d
  LEFT JOIN alias_table h ON h.alias = lower(regexp_replace(d.home_team, '^\s+|\s+$', '', 'g')) LEFT JOIN alias_table a ON a.alias = lower(regexp_replace(d.away_team, '^\s+|\s+$', '', 'g'))),
lastg AS (SELECT game_date, home_team_id, away_team_id, max(game_id) AS league_game_id FROM games
  WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL GROUP BY ALL),
linked AS (SELECT ids.*, lastg.league_game_id FROM ids LEFT JOIN lastg
  ON lastg.game_date = ids.game_date AND lastg.home_team_id = ids.home_team_id AND lastg.away_team_id = ids.away_team_id),
lines AS (SELECT league_game_id AS game_id,
    arg_min(spread_home, struct_pack(d := game_date, g := game_id)) AS spread_home,
    arg_min(total, struct_pack(d := game_date, g := game_id)) AS total
  FROM linked WHERE league_game_id IS NOT NULL GROUP BY league_game_id),
played AS (SELECT * FROM games WHERE home_score IS NOT NULL AND away_score IS NOT NULL
  AND NOT (home_score = 0 AND away_score = 0)),
docs_all AS (
  SELECT page_id, page_date, period, market, fetched_at, lower(format) AS fmt,
    CASE WHEN lower(format) = 'html'
      THEN nullif(regexp_extract(body, '<script[^>]*id="__NEXT_DATA__"[^>]*>(.*?)</script>', 1, 's'), '')
      ELSE body END AS doc
  FROM (SELECT * FROM odds_pages WHERE period = 'full-game')),
rows_all AS (
  SELECT *, CASE WHEN json_valid(doc) THEN CASE WHEN fmt = 'html'
      THEN json_extract(doc, '$.props.pageProps.oddsTables[0].oddsTableModel.gameRows')
      ELSE json_extract(doc, '$.pageProps.oddsTables[0].oddsTableModel.gameRows') END END AS gr
  FROM docs_all),
games_all AS (
  SELECT page_id, page_date, period, market, fetched_at,
    unnest(json_extract(gr, '$[*]')) AS g, generate_subscripts(json_extract(gr, '$[*]'), 1) AS gpos
  FROM rows_all WHERE json_type(gr) = 'ARRAY'),
named_all AS (
  SELECT *, TRY_CAST(json_extract_string(g, '$.gameView.gameId') AS BIGINT) AS game_id,
    first(json_extract_string(g, '$.gameView.homeTeam.fullName')) OVER gw AS home_team,
    first(json_extract_string(g, '$.gameView.awayTeam.fullName')) OVER gw AS away_team
  FROM games_all
  WINDOW gw AS (PARTITION BY page_id, TRY_CAST(json_extract_string(g, '$.gameView.gameId') AS BIGINT)
                ORDER BY gpos ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
views_all AS (
  SELECT page_id, page_date, period, market, fetched_at, game_id, home_team, away_team, gpos,
    unnest(json_extract(g, '$.oddsViews[*]')) AS v, generate_subscripts(json_extract(g, '$.oddsViews[*]'), 1) AS vpos
  FROM named_all WHERE game_id IS NOT NULL AND json_type(json_extract(g, '$.oddsViews')) = 'ARRAY'),
vals_all AS (
  SELECT *, json_extract_string(v, '$.sportsbook') AS sportsbook,
    TRY_CAST(json_extract_string(v, '$.currentLine.homeSpread') AS DOUBLE) AS hs,
    TRY_CAST(json_extract_string(v, '$.currentLine.awaySpread') AS DOUBLE) AS as_,
    TRY_CAST(json_extract_string(v, '$.currentLine.homeOdds') AS DOUBLE) AS ho,
    TRY_CAST(json_extract_string(v, '$.currentLine.awayOdds') AS DOUBLE) AS ao,
    TRY_CAST(json_extract_string(v, '$.currentLine.total') AS DOUBLE) AS tot,
    TRY_CAST(json_extract_string(v, '$.currentLine.overOdds') AS DOUBLE) AS oo,
    TRY_CAST(json_extract_string(v, '$.currentLine.underOdds') AS DOUBLE) AS uo
  FROM views_all WHERE json_type(v) = 'OBJECT'),
kept_all AS (
  SELECT * FROM vals_all WHERE sportsbook IS NOT NULL AND CASE market WHEN 'pointspread' THEN hs
    WHEN 'money-line' THEN ho WHEN 'totals' THEN tot END IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY page_id, game_id, sportsbook ORDER BY gpos DESC, vpos DESC) = 1),
quotes_all AS (
  SELECT page_id, fetched_at, page_date, period, market, game_id, sportsbook, home_team, away_team,
    CASE market WHEN 'pointspread' THEN hs WHEN 'totals' THEN tot END AS home_line,
    CASE market WHEN 'pointspread' THEN as_ WHEN 'totals' THEN tot END AS away_line,
    CAST(trunc(CASE WHEN market = 'totals' THEN oo ELSE ho END) AS BIGINT) AS home_odds,
    CAST(trunc(CASE WHEN market = 'totals' THEN uo ELSE ao END) AS BIGINT) AS away_odds
  FROM kept_all),
closing AS (SELECT game_id,
    arg_max(home_line, struct_pack(f := fetched_at, p := page_id)) FILTER (WHERE market = 'pointspread' AND home_line IS NOT NULL) AS closing_spread,
    arg_max(home_line, struct_pack(f := fetched_at, p := page_id)) FILTER (WHERE market = 'totals' AND home_line IS NOT NULL) AS closing_total
  FROM quotes_all WHERE sportsbook = 'northstar' GROUP BY game_id),
close AS (SELECT l.league_game_id AS game_id,
    arg_min(c.closing_spread, struct_pack(d := l.game_date, g := l.game_id)) AS closing_spread,
    arg_min(c.closing_total, struct_pack(d := l.game_date, g := l.game_id)) AS closing_total,
    arg_min(l.moneyline_away, struct_pack(d := l.game_date, g := l.game_id)) AS moneyline_away
  FROM linked l LEFT JOIN closing c ON c.game_id = l.game_id WHERE l.league_game_id IS NOT NULL GROUP BY l.league_game_id),
away AS (SELECT p.game_id, p.game_date,
    CASE WHEN away_score - home_score > abs(closing_spread) THEN 1 WHEN away_score - home_score < -abs(closing_spread) THEN -1 ELSE 0 END AS ats,
    CASE WHEN home_score + away_score > closing_total THEN 1 WHEN home_score + away_score < closing_total THEN -1 ELSE 0 END AS over_under,
    CASE WHEN moneyline_away > 0 THEN 100.0 / (moneyline_away + 100) WHEN moneyline_away IS NOT NULL THEN -moneyline_away / (100.0 - moneyline_away) END AS p_away,
    CASE WHEN moneyline_away > 0 THEN 100.0 / (moneyline_away + 100) WHEN moneyline_away IS NOT NULL THEN -moneyline_away / (100.0 - moneyline_away) END - CASE WHEN away_score - home_score > 0 THEN 1 ELSE 0 END AS prediction_error
  FROM played p LEFT JOIN close USING (game_id)),
home AS (SELECT p.game_id, p.game_date, CASE WHEN home_score - away_score > 0 THEN 1 ELSE 0 END AS home_win,
  home_score - away_score AS margin, home_score + away_score AS points,
  CASE WHEN home_score - away_score > l.spread_home THEN 1 WHEN home_score - away_score < l.spread_home THEN -1 ELSE 0 END AS ats, CASE WHEN home_score + away_score > l.total THEN 1 WHEN home_score + away_score < l.total THEN -1 ELSE 0 END AS over_under,
  CASE WHEN home_score - away_score > 0 THEN 1 ELSE 0 END AS ml_result
FROM played p LEFT JOIN lines l USING (game_id)),
bets AS (SELECT h.*, a.p_away, g.home_score, g.away_score FROM home h
  LEFT JOIN away a USING (game_id, game_date) LEFT JOIN games g USING (game_id, game_date))
SELECT 'margin_recompute' AS "check", 'error' AS severity,
  count(*) FILTER (WHERE abs(margin - (home_score - away_score)) > 1e-8 + 1e-5 * abs(home_score - away_score)) AS violations FROM bets
UNION ALL SELECT 'total_recompute', 'error',
  count(*) FILTER (WHERE abs(points - (home_score + away_score)) > 1e-8 + 1e-5 * abs(home_score + away_score)) FROM bets
UNION ALL SELECT 'prob_range', 'error', count(*) FILTER (WHERE p_away < 0 OR p_away > 1) FROM bets
UNION ALL SELECT 'result_domain', 'error', count(*) FILTER (WHERE ats NOT IN (-1, 0, 1) OR over_under NOT IN (-1, 0, 1)
  OR ml_result NOT IN (-1, 0, 1)) FROM bets
