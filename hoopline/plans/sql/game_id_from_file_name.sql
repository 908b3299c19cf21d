-- First run of exactly ten digits in the file name, compared with the normalised row id.
WITH r AS (SELECT DISTINCT file_name, game_id AS raw_game_id FROM player_box),
f AS (SELECT *, nullif(regexp_extract('x' || file_name || 'x', '[^0-9]([0-9]{10})[^0-9]', 1), '') AS file_game_id FROM r)
SELECT file_name, raw_game_id, file_game_id,
  CASE WHEN file_game_id IS NULL THEN NULL ELSE coalesce(file_game_id = CASE WHEN regexp_matches(regexp_replace(raw_game_id, '\.0$', ''), '^[0-9]{1,9}$')
      THEN lpad(regexp_replace(raw_game_id, '\.0$', ''), 10, '0') ELSE regexp_replace(raw_game_id, '\.0$', '') END, false) END AS agrees
FROM f
