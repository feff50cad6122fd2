WITH sightings AS (
  SELECT DISTINCT account_id, "timestamp", match_id FROM player_events
  WHERE account_id IS NOT NULL AND "timestamp" IS NOT NULL
), marked AS (
  SELECT *, epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (
    PARTITION BY account_id ORDER BY "timestamp") > 5400000000 AS opens
  FROM sightings
), numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY "timestamp") AS burst
  FROM marked
)
SELECT account_id, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(*) AS sightings
FROM numbered GROUP BY account_id, burst
