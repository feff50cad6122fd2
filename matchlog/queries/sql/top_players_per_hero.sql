WITH regulars AS (
  SELECT hero_id, account_id, arg_max_null(player_name, event_id) AS player_name, count(*) AS games,
         count(*) FILTER (won) AS wins,
         (coalesce(sum(kills), 0) + coalesce(sum(assists), 0)) / greatest(sum(deaths), 1)
           AS kda_ratio
  FROM ${shared/current_events} WHERE account_id IS NOT NULL AND hero_id <> 0
  GROUP BY ALL HAVING games >= 3
)
SELECT hero_id,
       row_number() OVER (PARTITION BY hero_id
                          ORDER BY kda_ratio DESC, games DESC, account_id)::INT AS place,
       * EXCLUDE (hero_id)
FROM regulars QUALIFY place <= 5
