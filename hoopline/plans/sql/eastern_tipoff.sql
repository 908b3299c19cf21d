-- Tip-off time of day in US Eastern time from the UTC instant text.
SELECT game_id, game_time_utc, strftime(timezone('America/New_York', TRY_CAST(trim(game_time_utc) AS TIMESTAMPTZ)), '%H:%M') AS tipoff_et FROM schedule
