-- The one row of statistics that is published for each hero and account.
WITH candidates AS (
  SELECT 'hero_stats' AS target, hero_id::BIGINT AS entity_id, hero_name AS entity_name,
         total_picks AS games, total_wins AS wins, win_rate, avg_kda
  FROM ${hero_stats}
  UNION ALL
  SELECT 'player_performance', account_id, player_name, games_played, wins, win_rate, avg_kda
  FROM ${player_performance}
)
SELECT *, count(*) OVER (PARTITION BY target, entity_id) - 1 AS superseded
FROM candidates WHERE entity_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY target, entity_id
                           ORDER BY games DESC, entity_name NULLS LAST) = 1
