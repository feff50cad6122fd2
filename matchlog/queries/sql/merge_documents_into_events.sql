WITH loaded AS (
  FROM ${flatten_matches} WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, player_slot
                             ORDER BY "timestamp" DESC, fetch_id DESC, player_pos DESC) = 1
), stored AS ${shared/current_events},
actions AS (
  SELECT match_id, player_slot,
         CASE WHEN s.event_id IS NULL THEN 'inserted' WHEN l.fetch_id IS NULL THEN 'untouched'
              WHEN s."timestamp" > l."timestamp" THEN 'stale' ELSE 'replaced' END AS action
  FROM stored s FULL JOIN loaded l USING (match_id, player_slot)
)
SELECT match_id, player_slot, action, "timestamp", account_id, hero_id, result, kills
FROM (FROM stored UNION ALL BY NAME FROM loaded) JOIN actions USING (match_id, player_slot)
WHERE (fetch_id IS NOT NULL) = (action IN ('inserted', 'replaced'))
