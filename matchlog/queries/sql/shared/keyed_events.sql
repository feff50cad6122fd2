-- The last version of every event, null being a key value.
SELECT * FROM player_events
QUALIFY row_number() OVER (PARTITION BY match_id, player_slot ORDER BY event_id DESC) = 1
