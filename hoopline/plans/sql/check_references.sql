-- Null keys, unknown team ids and abbreviations and negative scores in the team game list.
SELECT 'null_keys' AS "check", count(*) FILTER (WHERE game_id IS NULL OR team_id IS NULL) AS violations FROM team_games
UNION ALL SELECT 'unknown_team_id', count(*) FILTER (WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM franchises)) FROM team_games
UNION ALL SELECT 'unknown_abbreviation', count(*) FILTER (WHERE team_abbreviation IS NOT NULL AND team_abbreviation NOT IN (SELECT team_abbrev FROM franchises)) FROM team_games
UNION ALL SELECT 'negative_score', count(*) FILTER (WHERE pts < 0) FROM team_games
