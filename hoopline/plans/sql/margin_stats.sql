-- Largest and smallest lead and deviation of the integer score margin per game.
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM play_events)
  QUALIFY row_number() OVER (PARTITION BY game_id, event_num ORDER BY ingested_at DESC,
    period DESC, clock DESC, event_type DESC, action_text DESC, team_id DESC NULLS LAST, player1_id DESC NULLS LAST,
    player2_id DESC NULLS LAST, player3_id DESC NULLS LAST, score DESC NULLS LAST, score_margin DESC NULLS LAST,
    team_leading DESC NULLS LAST) = 1),
m AS (SELECT game_id, CASE WHEN trim(score_margin) = 'TIE' THEN 0
        WHEN regexp_matches(trim(score_margin), '^[+-]?[0-9]+$') THEN CAST(trim(score_margin) AS BIGINT) END AS v
      FROM latest)
SELECT game_id, max(v) AS max_lead, min(v) AS min_lead, stddev_samp(v) AS lead_volatility
FROM m GROUP BY game_id
