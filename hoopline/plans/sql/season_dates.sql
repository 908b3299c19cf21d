-- Calendar date and season label of every non-header archive row.
WITH body AS (SELECT page_id, row_no, any_value(season) AS season, any_value(cells) AS cells
  FROM odds_archive WHERE row_no <> 0 GROUP BY page_id, row_no)
SELECT page_id, row_no, CASE WHEN regexp_matches(trim(cells[1]), '^[0-9]{3,4}$') THEN TRY_CAST(printf('%04d-%02d-%02d',
    CASE WHEN CAST(left(trim(cells[1]), length(trim(cells[1])) - 2) AS INT) BETWEEN 8 AND 12 THEN season ELSE season + 1 END,
    CAST(left(trim(cells[1]), length(trim(cells[1])) - 2) AS INT), CAST(right(trim(cells[1]), 2) AS INT)) AS DATE) END AS game_date, printf('%d-%02d', season, (season + 1) % 100) AS season_label FROM body
