WITH events AS (
  SELECT DISTINCT "timestamp", match_id, player_slot, hero_name, team, result,
         to_timestamp(epoch_us("timestamp") // 900000000 * 900) AS window_start
  FROM player_events WHERE "timestamp" IS NOT NULL
)
SELECT window_start, 'hero' AS panel, '' AS parent, hero_name AS term, count(*) AS events
FROM events WHERE hero_name IS NOT NULL GROUP BY window_start, hero_name
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, hero_name) <= 20
UNION ALL
SELECT window_start, 'team_result', team, result, count(*)
FROM events WHERE team IS NOT NULL AND result IS NOT NULL GROUP BY ALL
