WITH entries AS ${resolve_listed_matches},
players AS (
  SELECT e.run_id, stated_id, unnest(json_extract(document, '$.players[*]')) AS player
  FROM entries e JOIN ${shared/response_objects} USING (response_id)
), events AS (
  SELECT run_id, stated_id, try_cast(player ->> 'hero_id' AS INT) AS hero_id,
         coalesce(CASE WHEN json_type(player -> 'player_slot') LIKE '%BIGINT'
                       THEN try_cast(player ->> 'player_slot' AS INT) END, 0) AS player_slot
  FROM players WHERE json_type(player -> 'hero_id') LIKE '%BIGINT' AND hero_id <> 0
), runs AS (
  SELECT run_id, count(*) AS listed, count(*) FILTER (outcome = 'collected') AS collected
  FROM entries GROUP BY run_id
), stored_keys AS (SELECT min(run_id) AS since FROM events GROUP BY stated_id, player_slot),
stored_heroes AS (SELECT min(run_id) AS since FROM events GROUP BY hero_id)
SELECT *, listed - collected AS failed,
       (SELECT count(*) FROM events e WHERE e.run_id = r.run_id) AS events,
       (SELECT count(DISTINCT hero_id) FROM events e WHERE e.run_id = r.run_id) AS heroes,
       (SELECT count(*) FROM stored_keys WHERE since <= run_id) AS stored_events,
       (SELECT count(*) FROM stored_heroes WHERE since <= run_id) AS stored_heroes
FROM runs r
