-- Game score per player-game; any null input gives 0.
WITH b AS (
  SELECT * REPLACE (CASE WHEN regexp_matches(regexp_replace(game_id, '\.0$', ''), '^[0-9]{1,9}$') THEN lpad(regexp_replace(game_id, '\.0$', ''), 10, '0') ELSE regexp_replace(game_id, '\.0$', '') END AS game_id, regexp_replace(player_name, '^\s+|\s+$', '', 'g') AS player_name),
    CASE WHEN regexp_matches(trim(min), '^[0-9]+:[0-9]{1,2}$')
      THEN CAST(split_part(trim(min), ':', 1) AS DOUBLE) + CAST(split_part(trim(min), ':', 2) AS DOUBLE) / 60.0
      WHEN regexp_matches(trim(min), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(min) AS DOUBLE) END AS minutes,
    CASE family WHEN 'traditional' THEN 0 WHEN 'advanced' THEN 1 WHEN 'hustle' THEN 2 ELSE 3 END AS fr
  FROM player_box WHERE game_id IS NOT NULL AND person_id IS NOT NULL AND team_id IS NOT NULL),
merged AS (
  SELECT game_id, person_id, team_id,
  first(player_name ORDER BY fr, file_name, player_name) FILTER (WHERE player_name IS NOT NULL) AS player_name,
  first(position ORDER BY fr, file_name, position) FILTER (WHERE position IS NOT NULL) AS position,
  first(start_position ORDER BY fr, file_name, start_position) FILTER (WHERE start_position IS NOT NULL) AS start_position,
  first(comment ORDER BY fr, file_name, comment) FILTER (WHERE comment IS NOT NULL) AS comment,
  first(minutes ORDER BY fr, file_name, minutes) FILTER (WHERE minutes IS NOT NULL) AS minutes,
  first(fgm ORDER BY fr, file_name, fgm) FILTER (WHERE fgm IS NOT NULL) AS fgm,
  first(fga ORDER BY fr, file_name, fga) FILTER (WHERE fga IS NOT NULL) AS fga,
  first(fg3m ORDER BY fr, file_name, fg3m) FILTER (WHERE fg3m IS NOT NULL) AS fg3m,
  first(fg3a ORDER BY fr, file_name, fg3a) FILTER (WHERE fg3a IS NOT NULL) AS fg3a,
  first(ftm ORDER BY fr, file_name, ftm) FILTER (WHERE ftm IS NOT NULL) AS ftm,
  first(fta ORDER BY fr, file_name, fta) FILTER (WHERE fta IS NOT NULL) AS fta,
  first(oreb ORDER BY fr, file_name, oreb) FILTER (WHERE oreb IS NOT NULL) AS oreb,
  first(dreb ORDER BY fr, file_name, dreb) FILTER (WHERE dreb IS NOT NULL) AS dreb,
  first(reb ORDER BY fr, file_name, reb) FILTER (WHERE reb IS NOT NULL) AS reb,
  first(ast ORDER BY fr, file_name, ast) FILTER (WHERE ast IS NOT NULL) AS ast,
  first(stl ORDER BY fr, file_name, stl) FILTER (WHERE stl IS NOT NULL) AS stl,
  first(blk ORDER BY fr, file_name, blk) FILTER (WHERE blk IS NOT NULL) AS blk,
  first(tov ORDER BY fr, file_name, tov) FILTER (WHERE tov IS NOT NULL) AS tov,
  first(pf ORDER BY fr, file_name, pf) FILTER (WHERE pf IS NOT NULL) AS pf,
  first(pts ORDER BY fr, file_name, pts) FILTER (WHERE pts IS NOT NULL) AS pts,
  first(plus_minus ORDER BY fr, file_name, plus_minus) FILTER (WHERE plus_minus IS NOT NULL) AS plus_minus,
  first(blka ORDER BY fr, file_name, blka) FILTER (WHERE blka IS NOT NULL) AS blka,
  first(pfd ORDER BY fr, file_name, pfd) FILTER (WHERE pfd IS NOT NULL) AS pfd,
  first(deflections ORDER BY fr, file_name, deflections) FILTER (WHERE deflections IS NOT NULL) AS deflections,
  first(contested_shots ORDER BY fr, file_name, contested_shots) FILTER (WHERE contested_shots IS NOT NULL) AS contested_shots,
  first(charges_drawn ORDER BY fr, file_name, charges_drawn) FILTER (WHERE charges_drawn IS NOT NULL) AS charges_drawn,
  first(loose_balls_recovered ORDER BY fr, file_name, loose_balls_recovered) FILTER (WHERE loose_balls_recovered IS NOT NULL) AS loose_balls_recovered,
  first(screen_assists ORDER BY fr, file_name, screen_assists) FILTER (WHERE screen_assists IS NOT NULL) AS screen_assists,
  first(possessions ORDER BY fr, file_name, possessions) FILTER (WHERE possessions IS NOT NULL) AS possessions,
  first(off_rating ORDER BY fr, file_name, off_rating) FILTER (WHERE off_rating IS NOT NULL) AS off_rating,
  first(def_rating ORDER BY fr, file_name, def_rating) FILTER (WHERE def_rating IS NOT NULL) AS def_rating,
  first(usg_pct ORDER BY fr, file_name, usg_pct) FILTER (WHERE usg_pct IS NOT NULL) AS usg_pct,
  first(ts_pct ORDER BY fr, file_name, ts_pct) FILTER (WHERE ts_pct IS NOT NULL) AS ts_pct,
  first(pace ORDER BY fr, file_name, pace) FILTER (WHERE pace IS NOT NULL) AS pace
  FROM b GROUP BY game_id, person_id, team_id)
SELECT game_id, person_id, team_id,
  coalesce(pts + 0.4 * fgm - 0.7 * fga - 0.4 * (fta - ftm) + 0.7 * oreb + 0.3 * dreb + stl + 0.7 * ast
           + 0.7 * blk - 0.4 * pf - tov, 0.0) AS game_score
FROM merged
