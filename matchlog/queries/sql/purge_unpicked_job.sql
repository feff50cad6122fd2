WITH events AS ${shared/keyed_events},
stored AS (
  SELECT 'events' AS table_name, hero_id, 1 AS picks FROM events
  UNION ALL
  SELECT 'hero_stats', hero_id, count(*) FROM events GROUP BY hero_id
)
SELECT table_name, count(picks) AS rows_before, count(*) FILTER (hero_id = 0) AS deleted,
       rows_before - deleted AS remaining,
       coalesce(sum(picks) FILTER (hero_id IS DISTINCT FROM 0), 0)::BIGINT AS remaining_picks
FROM (VALUES ('events'), ('hero_stats')) names(table_name) LEFT JOIN stored USING (table_name)
GROUP BY table_name
