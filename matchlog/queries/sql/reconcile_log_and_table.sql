WITH logged AS (
  FROM ${shared/log_events} WHERE match_id IS NOT NULL AND player_slot IS NOT NULL
  QUALIFY log_rank = max(log_rank) OVER (PARTITION BY match_id, player_slot)
), slots AS (
  SELECT match_id, l.log_rank, s.event_id,
         CASE WHEN l.log_rank IS NOT NULL AND s.event_id IS NOT NULL THEN list_distinct([
           if(l.account_id IS DISTINCT FROM s.account_id, 'account_id', NULL),
           if(l.assists IS DISTINCT FROM s.assists, 'assists', NULL),
           if(l.deaths IS DISTINCT FROM s.deaths, 'deaths', NULL),
           if(l.duration IS DISTINCT FROM s.duration, 'duration', NULL),
           if(l.gpm IS DISTINCT FROM s.gpm, 'gpm', NULL),
           if(l.hero_id IS DISTINCT FROM s.hero_id, 'hero_id', NULL),
           if(l.hero_name IS DISTINCT FROM s.hero_name, 'hero_name', NULL),
           if(l.kills IS DISTINCT FROM s.kills, 'kills', NULL),
           if(l.player_name IS DISTINCT FROM s.player_name, 'player_name', NULL),
           if(l.result IS DISTINCT FROM s.result, 'result', NULL)]) END AS differing
  FROM logged l FULL JOIN ${shared/current_events} s USING (match_id, player_slot)
)
SELECT match_id, count(*) FILTER (len(differing) = 0) AS same_slots,
       count(*) FILTER (len(differing) > 0) AS different_slots,
       count(*) FILTER (event_id IS NULL) AS log_only,
       count(*) FILTER (log_rank IS NULL) AS table_only,
       coalesce(array_to_string(list_sort(list_distinct(flatten(list(differing)))), ','), '')
         AS fields
FROM slots GROUP BY match_id
