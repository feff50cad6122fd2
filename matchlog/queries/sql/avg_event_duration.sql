SELECT avg(duration) AS avg_duration FROM player_events WHERE match_id IS NOT NULL
