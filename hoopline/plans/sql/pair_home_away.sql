-- Home and away rows of the team game list paired by game; each combination of distinct rows.
WITH t AS (SELECT DISTINCT * FROM team_games),
h AS (SELECT * FROM t WHERE contains(matchup, ' vs. ')),
a AS (SELECT * FROM t WHERE contains(matchup, ' @ '))
SELECT h.game_id, h.game_date, h.team_id AS home_team_id, a.team_id AS away_team_id,
  h.team_abbreviation AS home_team_abbr, a.team_abbreviation AS away_team_abbr,
  h.pts AS home_pts, a.pts AS away_pts, h.team_abbreviation || ' vs. ' || a.team_abbreviation AS matchup
FROM h JOIN a USING (game_id)
