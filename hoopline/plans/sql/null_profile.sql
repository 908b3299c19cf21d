-- Null count and percentage of every stored box-score column that has a null.
WITH c AS (
  SELECT 'file_name' AS column_name, count(*) FILTER (WHERE file_name IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'family' AS column_name, count(*) FILTER (WHERE family IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'game_id' AS column_name, count(*) FILTER (WHERE game_id IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'person_id' AS column_name, count(*) FILTER (WHERE person_id IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'team_id' AS column_name, count(*) FILTER (WHERE team_id IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'player_name' AS column_name, count(*) FILTER (WHERE player_name IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'position' AS column_name, count(*) FILTER (WHERE position IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'start_position' AS column_name, count(*) FILTER (WHERE start_position IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'comment' AS column_name, count(*) FILTER (WHERE comment IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'min' AS column_name, count(*) FILTER (WHERE min IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'fgm' AS column_name, count(*) FILTER (WHERE fgm IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'fga' AS column_name, count(*) FILTER (WHERE fga IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'fg3m' AS column_name, count(*) FILTER (WHERE fg3m IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'fg3a' AS column_name, count(*) FILTER (WHERE fg3a IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'ftm' AS column_name, count(*) FILTER (WHERE ftm IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'fta' AS column_name, count(*) FILTER (WHERE fta IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'oreb' AS column_name, count(*) FILTER (WHERE oreb IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'dreb' AS column_name, count(*) FILTER (WHERE dreb IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'reb' AS column_name, count(*) FILTER (WHERE reb IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'ast' AS column_name, count(*) FILTER (WHERE ast IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'stl' AS column_name, count(*) FILTER (WHERE stl IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'blk' AS column_name, count(*) FILTER (WHERE blk IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'tov' AS column_name, count(*) FILTER (WHERE tov IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'pf' AS column_name, count(*) FILTER (WHERE pf IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'pts' AS column_name, count(*) FILTER (WHERE pts IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'plus_minus' AS column_name, count(*) FILTER (WHERE plus_minus IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'blka' AS column_name, count(*) FILTER (WHERE blka IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'pfd' AS column_name, count(*) FILTER (WHERE pfd IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'deflections' AS column_name, count(*) FILTER (WHERE deflections IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'contested_shots' AS column_name, count(*) FILTER (WHERE contested_shots IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'charges_drawn' AS column_name, count(*) FILTER (WHERE charges_drawn IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'loose_balls_recovered' AS column_name, count(*) FILTER (WHERE loose_balls_recovered IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'screen_assists' AS column_name, count(*) FILTER (WHERE screen_assists IS NULL) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'possessions' AS column_name, count(*) FILTER (WHERE possessions IS NULL OR isnan(possessions)) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'off_rating' AS column_name, count(*) FILTER (WHERE off_rating IS NULL OR isnan(off_rating)) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'def_rating' AS column_name, count(*) FILTER (WHERE def_rating IS NULL OR isnan(def_rating)) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'usg_pct' AS column_name, count(*) FILTER (WHERE usg_pct IS NULL OR isnan(usg_pct)) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'ts_pct' AS column_name, count(*) FILTER (WHERE ts_pct IS NULL OR isnan(ts_pct)) AS null_count, count(*) AS n FROM player_box
  UNION ALL SELECT 'pace' AS column_name, count(*) FILTER (WHERE pace IS NULL OR isnan(pace)) AS null_count, count(*) AS n FROM player_box)
SELECT 'player_box' AS table_name, column_name, null_count, 100.0 * null_count / n AS null_pct FROM c WHERE null_count > 0
