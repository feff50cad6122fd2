-- The event written last for every known match.
SELECT * FROM player_events WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY event_id DESC) = 1
