WITH games AS (
  SELECT *, player_name IS DISTINCT FROM lag(player_name) OVER (
    PARTITION BY account_id ORDER BY "timestamp", event_id) AS renamed
  FROM ${shared/current_events}
  WHERE account_id IS NOT NULL AND "timestamp" IS NOT NULL AND player_name <> 'Anonymous'
), numbered AS (
  SELECT *, sum(renamed::INT) OVER (
    PARTITION BY account_id ORDER BY "timestamp", event_id)::INT AS version
  FROM games
)
SELECT account_id, version, player_name, min("timestamp") AS valid_from,
       lead(valid_from) OVER (PARTITION BY account_id ORDER BY version) AS valid_to,
       count(*) AS games
FROM numbered GROUP BY account_id, version, player_name
