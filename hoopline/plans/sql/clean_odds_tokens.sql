-- Archive odds cells 9 to 12 as numbers, no-line tokens as 0.
WITH body AS (SELECT page_id, row_no, any_value(season) AS season, any_value(cells) AS cells
  FROM odds_archive WHERE row_no <> 0 GROUP BY page_id, row_no)
SELECT page_id, row_no, CAST(p AS INT) AS position, cells[p + 1] AS raw, CASE WHEN cells[p + 1] IS NULL OR cells[p + 1] IN ('pk', 'PK', 'NL', 'nl', 'a100', 'a105', 'a110', '.5+03', '.5ev', '-') THEN 0.0 ELSE TRY_CAST(regexp_replace(cells[p + 1], '^\+', '') AS DOUBLE) END AS value
FROM body CROSS JOIN (VALUES (9), (10), (11), (12)) t(p)
