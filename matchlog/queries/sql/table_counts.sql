SELECT 'events' AS table_name, count(*) AS row_count FROM ${upsert_events}
UNION ALL
SELECT 'hero_stats', count(*) FROM ${upsert_hero_stats}
