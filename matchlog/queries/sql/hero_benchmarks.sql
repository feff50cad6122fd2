WITH sorted AS (
  SELECT hero_id, metric, count(*) AS samples, list(value ORDER BY value) AS rising
  FROM ${shared/current_events}
    UNPIVOT (value FOR metric IN (gpm, xpm, kills, last_hits, hero_damage, tower_damage))
  WHERE hero_id <> 0 GROUP BY ALL
)
SELECT hero_id, metric, samples,
       rising[(samples * 10 + 99) // 100] AS p10, rising[(samples * 50 + 99) // 100] AS p50,
       rising[(samples * 90 + 99) // 100] AS p90, rising[(samples * 99 + 99) // 100] AS p99
FROM sorted
