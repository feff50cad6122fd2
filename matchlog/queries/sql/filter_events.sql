SELECT event_id, "timestamp", match_id, player_slot, game_mode, account_id, player_name,
       hero_name, team, result, kills, deaths, assists
FROM ${shared/keyed_events}
WHERE "timestamp" >= TIMESTAMPTZ '2025-03-10 00:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2025-04-21 00:00:00+00'
  AND game_mode IN (1, 7) AND team = 'Dire' AND result IN ('WIN', 'UNKNOWN')
