-- Game dates crossed with periods and markets whose odds page with game rows has not landed.
WITH docs AS (
  SELECT page_id, page_date, period, market, fetched_at, lower(format) AS fmt,
    CASE WHEN lower(format) = 'html'
      THEN nullif(regexp_extract(body, '<script[^>]*id="__NEXT_DATA__"[^>]*>(.*?)</script>', 1, 's'), '')
      ELSE body END AS doc
  FROM odds_pages),
rows AS (
  SELECT *, CASE WHEN json_valid(doc) THEN CASE WHEN fmt = 'html'
      THEN json_extract(doc, '$.props.pageProps.oddsTables[0].oddsTableModel.gameRows')
      ELSE json_extract(doc, '$.pageProps.oddsTables[0].oddsTableModel.gameRows') END END AS gr
  FROM docs),
dates AS (SELECT DISTINCT coalesce(
    TRY_CAST(regexp_extract(trim(game_date_est), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ][0-9:.]+.*)?$', 1) AS DATE),
    CAST(try_strptime(nullif(regexp_extract(trim(game_date_est), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( [0-9:.]+)?$', 1), ''), '%m/%d/%Y') AS DATE)) AS page_date
  FROM schedule),
wanted AS (SELECT page_date, period, market FROM dates
  CROSS JOIN (VALUES ('full-game'), ('1st-half'), ('2nd-half'), ('1st-quarter'), ('2nd-quarter'), ('3rd-quarter'), ('4th-quarter')) p(period)
  CROSS JOIN (VALUES ('pointspread'), ('money-line'), ('totals')) m(market)
  WHERE page_date IS NOT NULL),
landed AS (SELECT DISTINCT page_date, period, market FROM rows WHERE json_type(gr) = 'ARRAY' AND json_array_length(gr) > 0)
SELECT * FROM wanted w WHERE NOT EXISTS (
  SELECT 1 FROM landed l WHERE l.page_date = w.page_date AND l.period = w.period AND l.market = w.market)
