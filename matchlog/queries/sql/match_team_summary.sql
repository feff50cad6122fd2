WITH events AS ${shared/current_events},
sides AS (
  SELECT match_id, radiant, count(*) AS players,
         coalesce(string_agg(nullif(hero_id, 0), ',' ORDER BY player_slot), '') AS lineup,
         coalesce(
           sum(COLUMNS(['kills', 'deaths', 'gpm', 'hero_damage', 'tower_damage'])), 0)::BIGINT
  FROM events GROUP BY match_id, radiant
), winners AS (
  SELECT match_id, arg_max_null(radiant_win, event_id) AS radiant_win FROM events GROUP BY match_id
)
SELECT a.match_id, if(a.radiant, 'Radiant', 'Dire') AS side, a.* EXCLUDE (match_id, radiant),
       a.gpm - b.gpm AS gpm_lead, radiant_win = a.radiant AS won
FROM sides a JOIN winners USING (match_id)
LEFT JOIN sides b ON a.match_id = b.match_id AND a.radiant <> b.radiant
