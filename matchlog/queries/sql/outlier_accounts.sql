WITH scored AS (
  SELECT account_id, won, (gpm - avg(gpm) OVER peers) / stddev_pop(gpm) OVER peers AS z
  FROM ${shared/current_events} WHERE gpm IS NOT NULL AND hero_id <> 0
  WINDOW peers AS (PARTITION BY hero_id, game_mode)
  QUALIFY count(*) OVER peers >= 10 AND min(gpm) OVER peers < max(gpm) OVER peers
)
SELECT account_id, count(*) AS games, count(*) FILTER (won) AS wins,
       avg(z) AS mean_z, max(z) AS max_z
FROM scored WHERE account_id IS NOT NULL GROUP BY account_id HAVING games >= 5 AND mean_z > 0.75
