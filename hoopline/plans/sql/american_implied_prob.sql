-- Implied probabilities of every quoted moneyline side.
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
games AS (
  SELECT page_id, page_date, period, market, fetched_at,
    unnest(json_extract(gr, '$[*]')) AS g, generate_subscripts(json_extract(gr, '$[*]'), 1) AS gpos
  FROM rows WHERE json_type(gr) = 'ARRAY'),
named AS (
  SELECT *, TRY_CAST(json_extract_string(g, '$.gameView.gameId') AS BIGINT) AS game_id,
    first(json_extract_string(g, '$.gameView.homeTeam.fullName')) OVER gw AS home_team,
    first(json_extract_string(g, '$.gameView.awayTeam.fullName')) OVER gw AS away_team
  FROM games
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
  FROM kept)
SELECT page_date, period, game_id, sportsbook, CASE WHEN home_odds > 0 THEN 100.0 / (home_odds + 100) WHEN home_odds IS NOT NULL THEN -home_odds / (100.0 - home_odds) END AS p_home, CASE WHEN away_odds > 0 THEN 100.0 / (away_odds + 100) WHEN away_odds IS NOT NULL THEN -away_odds / (100.0 - away_odds) END AS p_away,
  CASE WHEN home_odds > 0 THEN 100.0 / (home_odds + 100) WHEN home_odds IS NOT NULL THEN -home_odds / (100.0 - home_odds) END + CASE WHEN away_odds > 0 THEN 100.0 / (away_odds + 100) WHEN away_odds IS NOT NULL THEN -away_odds / (100.0 - away_odds) END AS overround
FROM quotes WHERE market = 'money-line'
