-- Archive rows 1 and 2, 3 and 4, ... of each page as one game, away then home.
WITH body AS (SELECT page_id, row_no, any_value(season) AS season, any_value(cells) AS cells
  FROM odds_archive WHERE row_no <> 0 GROUP BY page_id, row_no),
ranked AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY row_no) AS rn FROM body),
pairs AS (
  SELECT a.page_id, CAST((a.rn + 1) // 2 AS BIGINT) AS pair_no, a.season, a.cells AS ac, h.cells AS hc
  FROM ranked a JOIN ranked h ON a.page_id = h.page_id AND h.rn = a.rn + 1 WHERE a.rn % 2 = 1)
SELECT page_id, pair_no, ac[1] AS date_text, ac[4] AS away_team, hc[4] AS home_team,
  TRY_CAST(trim(ac[5]) AS BIGINT) AS away_q1, TRY_CAST(trim(hc[5]) AS BIGINT) AS home_q1,
  TRY_CAST(trim(ac[9]) AS BIGINT) AS away_final, TRY_CAST(trim(hc[9]) AS BIGINT) AS home_final,
  ac[10] AS away_open, hc[10] AS home_open, ac[11] AS away_close, hc[11] AS home_close,
  ac[12] AS away_ml, hc[12] AS home_ml, ac[13] AS away_2h, hc[13] AS home_2h
FROM pairs
