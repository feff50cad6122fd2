WITH events AS ${shared/log_events},
builds AS (
  SELECT 1 AS build, * FROM events
  UNION ALL
  SELECT unnest([2, 3]), * FROM events
  WHERE (log_partition, log_offset) IN (SELECT (log_partition, log_offset) FROM ${compact_event_log})
     OR NOT EXISTS (FROM events WHERE match_id IS NOT NULL AND player_slot IS NOT NULL)
), totals AS (
  SELECT build, count(*) AS events, count(*) FILTER (result = 'WIN') AS wins,
         count(DISTINCT (hero_id, hero_name)) AS heroes,
         count(DISTINCT (account_id, player_name)) AS players
  FROM builds GROUP BY build
)
SELECT build, table_name, reader, coalesce([events, heroes, players][place], 0) AS row_count,
       coalesce(events, 0) AS events, coalesce(wins, 0) AS wins
FROM (VALUES (1), (2), (3)) b(build) LEFT JOIN totals USING (build),
     (VALUES (1, 'match_events'), (2, 'hero_stats'), (3, 'player_performance')) t(place, table_name),
     (VALUES ('path'), ('sql')) r(reader)
