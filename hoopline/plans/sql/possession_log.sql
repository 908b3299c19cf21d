-- Possessions: runs of ball events of one team in one period, by event number.
WITH latest AS (
    SELECT *, max(ingested_at) OVER (PARTITION BY game_id, event_num) AS newest FROM play_events
), events AS (
    SELECT game_id, event_num, max(team_id) AS team_id, max(period) AS period, max(event_type) AS event_type
    FROM latest WHERE ingested_at = newest GROUP BY game_id, event_num
), ball AS (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY event_num) AS n
    FROM events
    WHERE team_id IS NOT NULL AND event_type IN ('made_2', 'made_3', 'miss', 'ft_made', 'ft_miss', 'turnover')
), starts AS (
    SELECT b.*, CASE WHEN a.n IS NULL OR a.team_id IS DISTINCT FROM b.team_id
                       OR a.period IS DISTINCT FROM b.period THEN 1 ELSE 0 END AS first_one
    FROM ball b LEFT JOIN ball a ON a.game_id = b.game_id AND a.n = b.n - 1
), numbered AS (
    SELECT *, CAST(sum(first_one) OVER (PARTITION BY game_id ORDER BY n) AS BIGINT) AS possession_no FROM starts
)
SELECT game_id, possession_no, max(period) AS period, max(team_id) AS team_id,
       min(event_num) AS first_event, max(event_num) AS last_event,
       count(*) FILTER (event_type IN ('made_2', 'made_3', 'miss')) AS shots,
       count(*) FILTER (event_type = 'turnover') AS turnovers,
       CAST(sum(CASE event_type WHEN 'made_2' THEN 2 WHEN 'made_3' THEN 3 WHEN 'ft_made' THEN 1 ELSE 0 END) AS BIGINT) AS points
FROM numbered
GROUP BY game_id, possession_no
