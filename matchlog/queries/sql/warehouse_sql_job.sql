SELECT 'top_heroes' AS report, place, hero_id::BIGINT AS entity_id, hero_name AS entity_name,
       total_picks AS games, win_rate, NULL::DOUBLE AS avg_kda, NULL::DOUBLE AS avg_duration
FROM ${top_heroes}
UNION ALL
SELECT 'top_players', place, account_id, player_name, games_played, win_rate, avg_kda, NULL
FROM ${top_players}
UNION ALL
SELECT 'avg_duration', 1, NULL, NULL, NULL, NULL, NULL, avg_duration FROM ${avg_event_duration}
