SELECT coalesce(match_id::VARCHAR, 'None')
         || '_' || coalesce(player_slot::VARCHAR, 'None') AS doc_id,
       log_partition, log_offset, match_id, player_slot, account_id, player_name, hero_id, result,
       duration, kills, deaths, assists
FROM ${shared/log_events} WHERE NOT malformed
QUALIFY log_rank = max(log_rank) OVER (PARTITION BY match_id, player_slot)
