-- Franchise id per archive team spelling: city without spaces, plus the nickname initial for a shared city.
WITH f AS (SELECT *, regexp_replace(team_city, '\s', '', 'g') AS city FROM franchises),
names AS (
  SELECT city AS name, team_id, full_team_name FROM f WHERE city IN (SELECT city FROM f GROUP BY city HAVING count(*) = 1)
  UNION ALL SELECT city || left(team_name, 1), team_id, full_team_name FROM f),
best AS (SELECT name, arg_min(team_id, team_id) AS team_id, arg_min(full_team_name, team_id) AS full_team_name FROM names GROUP BY name),
raw AS (SELECT DISTINCT cells[4] AS raw_name FROM odds_archive WHERE row_no <> 0 AND cells[4] IS NOT NULL)
SELECT raw_name, best.team_id, coalesce(best.full_team_name, raw_name) AS standard_name
FROM raw LEFT JOIN best ON best.name = raw.raw_name
