WITH games AS (
  FROM player_events
  WHERE account_id IS NOT NULL AND match_id IS NOT NULL AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, match_id
                             ORDER BY "timestamp" DESC, event_id DESC) = 1
), recent AS (
  SELECT *,
         row_number() OVER (PARTITION BY account_id ORDER BY "timestamp" DESC, event_id DESC) AS age
  FROM games QUALIFY age <= 10
)
SELECT account_id, count(*)::INT AS games,
       string_agg(CASE result WHEN 'WIN' THEN 'W' WHEN 'LOSS' THEN 'L' ELSE '?' END, ''
                  ORDER BY age DESC) AS form,
       coalesce(sum(kills), 0)::BIGINT AS kills, arg_min(match_id, age) AS last_match_id,
       max("timestamp") AS last_seen, arg_min_null(player_name, age) AS player_name
FROM recent GROUP BY account_id
