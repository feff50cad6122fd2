WITH seen AS (
  SELECT DISTINCT match_id, player_slot, timezone('UTC', "timestamp")::DATE AS seen_on
  FROM player_events
), placed AS (
  SELECT *, seen_on IS NOT DISTINCT FROM event_date AS stays
  FROM seen JOIN ${shared/current_events} USING (match_id, player_slot)
)
SELECT seen_on AS event_date, count(*) FILTER (stays) AS events,
       count(DISTINCT match_id) FILTER (stays) AS matches,
       count(*) FILTER (stays AND won) AS wins, count(*) FILTER (NOT stays) AS moved_out
FROM placed GROUP BY seen_on
