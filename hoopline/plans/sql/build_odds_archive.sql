-- The historical odds table, one row per archived game.
WITH body AS (SELECT page_id, row_no, any_value(season) AS season, any_value(cells) AS cells
  FROM odds_archive WHERE row_no <> 0 GROUP BY page_id, row_no),
ranked AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY row_no) AS rn FROM body),
pairs AS (
  SELECT a.page_id, CAST((a.rn + 1) // 2 AS BIGINT) AS pair_no, a.season, a.cells AS ac, h.cells AS hc
  FROM ranked a JOIN ranked h ON a.page_id = h.page_id AND h.rn = a.rn + 1 WHERE a.rn % 2 = 1),
n AS (SELECT page_id, pair_no, season, ac[1] AS date_text, ac[4] AS away_team, hc[4] AS home_team,
  TRY_CAST(trim(ac[9]) AS BIGINT) AS away_final, TRY_CAST(trim(hc[9]) AS BIGINT) AS home_final,
  CASE WHEN ac[10] IS NULL OR ac[10] IN ('pk', 'PK', 'NL', 'nl', 'a100', 'a105', 'a110', '.5+03', '.5ev', '-') THEN 0.0 ELSE TRY_CAST(regexp_replace(ac[10], '^\+', '') AS DOUBLE) END AS ao, CASE WHEN hc[10] IS NULL OR hc[10] IN ('pk', 'PK', 'NL', 'nl', 'a100', 'a105', 'a110', '.5+03', '.5ev', '-') THEN 0.0 ELSE TRY_CAST(regexp_replace(hc[10], '^\+', '') AS DOUBLE) END AS ho, CASE WHEN ac[11] IS NULL OR ac[11] IN ('pk', 'PK', 'NL', 'nl', 'a100', 'a105', 'a110', '.5+03', '.5ev', '-') THEN 0.0 ELSE TRY_CAST(regexp_replace(ac[11], '^\+', '') AS DOUBLE) END AS ac_, CASE WHEN hc[11] IS NULL OR hc[11] IN ('pk', 'PK', 'NL', 'nl', 'a100', 'a105', 'a110', '.5+03', '.5ev', '-') THEN 0.0 ELSE TRY_CAST(regexp_replace(hc[11], '^\+', '') AS DOUBLE) END AS hc_,
  CASE WHEN ac[12] IS NULL OR ac[12] IN ('pk', 'PK', 'NL', 'nl', 'a100', 'a105', 'a110', '.5+03', '.5ev', '-') THEN 0.0 ELSE TRY_CAST(regexp_replace(ac[12], '^\+', '') AS DOUBLE) END AS aml, CASE WHEN hc[12] IS NULL OR hc[12] IN ('pk', 'PK', 'NL', 'nl', 'a100', 'a105', 'a110', '.5+03', '.5ev', '-') THEN 0.0 ELSE TRY_CAST(regexp_replace(hc[12], '^\+', '') AS DOUBLE) END AS hml, CASE WHEN ac[13] IS NULL OR ac[13] IN ('pk', 'PK', 'NL', 'nl', 'a100', 'a105', 'a110', '.5+03', '.5ev', '-') THEN 0.0 ELSE TRY_CAST(regexp_replace(ac[13], '^\+', '') AS DOUBLE) END AS a2, CASE WHEN hc[13] IS NULL OR hc[13] IN ('pk', 'PK', 'NL', 'nl', 'a100', 'a105', 'a110', '.5+03', '.5ev', '-') THEN 0.0 ELSE TRY_CAST(regexp_replace(hc[13], '^\+', '') AS DOUBLE) END AS h2
  FROM pairs),
s AS (SELECT *, coalesce(ao < ho, false) AS away_sp, coalesce(hml < aml, false) AS fav FROM n)
SELECT printf('%d-%02d', season, (season + 1) % 100) AS season, CASE WHEN regexp_matches(trim(date_text), '^[0-9]{3,4}$') THEN TRY_CAST(printf('%04d-%02d-%02d',
    CASE WHEN CAST(left(trim(date_text), length(trim(date_text)) - 2) AS INT) BETWEEN 8 AND 12 THEN season ELSE season + 1 END,
    CAST(left(trim(date_text), length(trim(date_text)) - 2) AS INT), CAST(right(trim(date_text), 2) AS INT)) AS DATE) END AS game_date, away_team, home_team,
  away_final, home_final, CAST(aml AS BIGINT) AS away_moneyline, CAST(hml AS BIGINT) AS home_moneyline,
  (CASE WHEN fav THEN -1 ELSE 1 END) * (CASE WHEN away_sp THEN ao ELSE ho END) AS open_home_spread, (CASE WHEN fav THEN -1 ELSE 1 END) * (CASE WHEN away_sp THEN ac_ ELSE hc_ END) AS close_home_spread,
  (CASE WHEN away_sp THEN ho ELSE ao END) AS open_total, (CASE WHEN away_sp THEN hc_ ELSE ac_ END) AS close_total,
  (CASE WHEN fav THEN -1 ELSE 1 END) * (CASE WHEN away_sp THEN a2 ELSE h2 END) AS second_half_home_spread, (CASE WHEN away_sp THEN h2 ELSE a2 END) AS second_half_total, page_id, pair_no
FROM s
