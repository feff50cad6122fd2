WITH events AS (
  SELECT *, row_number() OVER (PARTITION BY match_id, player_slot
                               ORDER BY fetch_id DESC, player_pos DESC) = 1 AS kept
  FROM ${flatten_matches} LEFT JOIN ${shared/heroes} USING (hero_id)
)
SELECT f.match_id, max(fetch_id) AS archived_fetch_id, count(player_pos) AS logged_events,
       count(*) FILTER (kept) AS stored_events,
       coalesce(sum(kills) FILTER (kept), 0)::BIGINT AS stored_kills,
       count(*) FILTER (kept AND result = 'WIN') AS stored_wins,
       count(*) FILTER (kept AND listed_name IS NULL) AS unknown_heroes
FROM ${shared/fetches} f LEFT JOIN events USING (fetch_id) GROUP BY f.match_id
