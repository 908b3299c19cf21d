-- One row per game and event number: the latest ingested version.
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM play_events)
  QUALIFY row_number() OVER (PARTITION BY game_id, event_num ORDER BY ingested_at DESC,
    period DESC, clock DESC, event_type DESC, action_text DESC, team_id DESC NULLS LAST, player1_id DESC NULLS LAST,
    player2_id DESC NULLS LAST, player3_id DESC NULLS LAST, score DESC NULLS LAST, score_margin DESC NULLS LAST,
    team_leading DESC NULLS LAST) = 1)
SELECT * FROM latest
