WITH versions AS (
  SELECT DISTINCT match_id, player_slot, event_id,
         COLUMNS(['duration', 'radiant_win', 'account_id', 'player_name', 'result', 'hero_id',
                  'hero_name', 'kills', 'deaths', 'assists',
                  'hero_damage', 'tower_damage'])::VARCHAR
  FROM player_events WHERE match_id IS NOT NULL AND player_slot IS NOT NULL
)
SELECT match_id, player_slot, event_id, lag(event_id) OVER in_order AS previous_event_id,
       field, lag(new_value) OVER in_order AS old_value, new_value
FROM versions UNPIVOT INCLUDE NULLS (
  new_value FOR field IN (COLUMNS(* EXCLUDE (match_id, player_slot, event_id))))
WINDOW in_order AS (PARTITION BY match_id, player_slot, field ORDER BY event_id)
QUALIFY previous_event_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
