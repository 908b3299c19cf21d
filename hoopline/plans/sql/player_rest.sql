-- Days since the player's previous game, back-to-back flag and rest category.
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
  FROM b GROUP BY game_id, person_id, team_id),
tg AS (
  SELECT * FROM (SELECT DISTINCT * FROM team_games)
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY CAST(min IS NOT NULL AS INT) + CAST(pts IS NOT NULL AS INT) + CAST(fgm IS NOT NULL AS INT) + CAST(fga IS NOT NULL AS INT) + CAST(fg3m IS NOT NULL AS INT) + CAST(fg3a IS NOT NULL AS INT) + CAST(ftm IS NOT NULL AS INT) + CAST(fta IS NOT NULL AS INT) + CAST(oreb IS NOT NULL AS INT) + CAST(dreb IS NOT NULL AS INT) + CAST(reb IS NOT NULL AS INT) + CAST(ast IS NOT NULL AS INT) + CAST(stl IS NOT NULL AS INT) + CAST(blk IS NOT NULL AS INT) + CAST(tov IS NOT NULL AS INT) + CAST(pf IS NOT NULL AS INT) + CAST(plus_minus IS NOT NULL AS INT) DESC, pts DESC NULLS LAST,
    season_id DESC NULLS LAST, team_abbreviation DESC NULLS LAST, team_name DESC NULLS LAST, game_date DESC NULLS LAST, matchup DESC NULLS LAST, wl DESC NULLS LAST, min DESC NULLS LAST, pts DESC NULLS LAST, fgm DESC NULLS LAST, fga DESC NULLS LAST, fg3m DESC NULLS LAST, fg3a DESC NULLS LAST, ftm DESC NULLS LAST, fta DESC NULLS LAST, oreb DESC NULLS LAST, dreb DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST, stl DESC NULLS LAST, blk DESC NULLS LAST, tov DESC NULLS LAST, pf DESC NULLS LAST, plus_minus DESC NULLS LAST) = 1),
h AS (SELECT DISTINCT * FROM tg WHERE contains(matchup, ' vs. ')),
a AS (SELECT DISTINCT * FROM tg WHERE contains(matchup, ' @ ')),
pairs AS (
  SELECT h.game_id, TRY_CAST(h.game_date AS DATE) AS game_date,
    arg_min(struct_pack(hid := h.team_id, aid := a.team_id, habbr := h.team_abbreviation,
      aabbr := a.team_abbreviation, hpts := h.pts, apts := a.pts,
      matchup := h.team_abbreviation || ' vs. ' || a.team_abbreviation), struct_pack(x := h.team_id, y := a.team_id)) AS p
  FROM h JOIN a USING (game_id) GROUP BY 1, 2),
sched AS (
  SELECT game_id, coalesce(
    TRY_CAST(regexp_extract(trim(game_date_est), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ][0-9:.]+.*)?$', 1) AS DATE),
    CAST(try_strptime(nullif(regexp_extract(trim(game_date_est), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( [0-9:.]+)?$', 1), ''), '%m/%d/%Y') AS DATE)) AS game_date, strftime(timezone('America/New_York', TRY_CAST(trim(game_time_utc) AS TIMESTAMPTZ)), '%H:%M') AS tipoff_et, season, season_type_id,
    home_team_id, away_team_id, home_team_abbr, away_team_abbr, home_score, away_score
  FROM schedule QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, game_date_est DESC) = 1),
j AS (
  SELECT coalesce(p.game_id, s.game_id) AS game_id, coalesce(p.game_date, s.game_date) AS game_date,
    s.tipoff_et, s.season, s.season_type_id,
    coalesce(p.p.hid, s.home_team_id) AS home_team_id, coalesce(p.p.aid, s.away_team_id) AS away_team_id,
    coalesce(p.p.habbr, s.home_team_abbr) AS home_team_abbr, coalesce(p.p.aabbr, s.away_team_abbr) AS away_team_abbr,
    coalesce(s.home_score, p.p.hpts) AS home_score, coalesce(s.away_score, p.p.apts) AS away_score,
    p.p.matchup AS matchup
  FROM pairs p FULL JOIN sched s ON p.game_id = s.game_id AND p.game_date IS NOT DISTINCT FROM s.game_date),
games AS (
  SELECT j.game_id, j.game_date, tipoff_et, season, season_type_id, home_team_id, away_team_id,
    home_team_abbr, away_team_abbr, fh.full_team_name AS home_team_name, fa.full_team_name AS away_team_name,
    home_score, away_score, matchup
  FROM j LEFT JOIN franchises fh ON fh.team_id = j.home_team_id LEFT JOIN franchises fa ON fa.team_id = j.away_team_id
  WHERE j.game_id IS NOT NULL),
gd AS (SELECT game_id, min(game_date) AS game_date FROM games GROUP BY game_id),
pg AS (SELECT m.*, gd.game_date,
    fgm / nullif(fga, 0) AS fg_pct, fg3m / nullif(fg3a, 0) AS fg3_pct, ftm / nullif(fta, 0) AS ft_pct,
    pts / nullif(2 * (fga + 0.44 * fta), 0) AS ts_pct_r, (fgm + 0.5 * fg3m) / nullif(fga, 0) AS efg_pct
  FROM merged m LEFT JOIN gd USING (game_id)),
r AS (SELECT game_id, person_id, team_id, game_date,
  CAST(game_date - lag(game_date) OVER (PARTITION BY person_id ORDER BY game_date NULLS FIRST, game_id) AS INT) AS days_rest FROM pg)
SELECT *, CASE WHEN days_rest = 1 THEN 1 ELSE 0 END AS is_back_to_back,
  CASE WHEN days_rest < 0 THEN '0' WHEN days_rest = 0 THEN '1' WHEN days_rest = 1 THEN '2'
       WHEN days_rest = 2 THEN '3' WHEN days_rest >= 3 THEN '4+' END AS rest_category
FROM r
