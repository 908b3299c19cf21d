-- Events whose leading side differs from the previous event's; null comparisons count.
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM play_events)
  QUALIFY row_number() OVER (PARTITION BY game_id, event_num ORDER BY ingested_at DESC,
    period DESC, clock DESC, event_type DESC, action_text DESC, team_id DESC NULLS LAST, player1_id DESC NULLS LAST,
    player2_id DESC NULLS LAST, player3_id DESC NULLS LAST, score DESC NULLS LAST, score_margin DESC NULLS LAST,
    team_leading DESC NULLS LAST) = 1),
c AS (SELECT game_id,
  CASE WHEN coalesce(team_leading <> lag(team_leading) OVER (PARTITION BY game_id ORDER BY event_num), true) THEN 1 ELSE 0 END AS chg
  FROM latest)
SELECT game_id, CAST(CASE WHEN count(*) > 1 THEN sum(chg) ELSE 0 END AS BIGINT) AS lead_changes
FROM c GROUP BY game_id
