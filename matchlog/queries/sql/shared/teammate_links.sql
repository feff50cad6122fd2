-- Accounts that shared a side in at least three matches, in both directions.
WITH events AS ${shared/current_events}
SELECT a.account_id AS source, b.account_id AS target, count(DISTINCT match_id) AS weight
FROM events a JOIN events b USING (match_id, radiant)
WHERE a.account_id <> b.account_id
GROUP BY ALL HAVING weight >= 3
