WITH slots AS (
  SELECT match_id, "timestamp", player_slot, count(*) AS records, min(appended_at) AS arrived_at
  FROM ${shared/log_events}
  WHERE match_id IS NOT NULL AND "timestamp" IS NOT NULL
    AND (player_slot BETWEEN 0 AND 4 OR player_slot BETWEEN 128 AND 132)
  GROUP BY ALL
), fetches AS (
  SELECT match_id, "timestamp", sum(records)::BIGINT AS records, list(player_slot) AS present,
         min(arrived_at) AS first_at, max(arrived_at) AS last_at
  FROM slots GROUP BY ALL
)
SELECT match_id, "timestamp", records, len(present)::INT AS slots,
       coalesce(array_to_string(
         [slot FOR slot IN range(5) || range(128, 133) IF NOT list_contains(present, slot)],
         ','), '') AS missing_slots,
       first_at, if(len(present) = 10, last_at, NULL) AS completed_at
FROM fetches
