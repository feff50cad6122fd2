SELECT match_id, player_slot, log_partition, log_offset,
       count(*) OVER (PARTITION BY match_id, player_slot, value) - 1 AS retries,
       count(*) OVER (PARTITION BY match_id, player_slot) - 1 - retries AS older_versions
FROM ${shared/log_events} WHERE match_id IS NOT NULL AND player_slot IS NOT NULL
QUALIFY log_rank = max(log_rank) OVER (PARTITION BY match_id, player_slot)
