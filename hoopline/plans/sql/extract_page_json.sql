-- Each stored page's game-row count (the array itself is compared by the tests in Python).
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
  FROM docs)
SELECT page_id, page_date, period, market,
  CAST(CASE WHEN json_type(gr) = 'ARRAY' THEN json_array_length(gr) ELSE 0 END AS INT) AS n_game_rows
FROM rows
