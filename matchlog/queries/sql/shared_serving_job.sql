WITH players AS (
  SELECT e.run_id, pos, stated_id, document -> 'radiant_win' AS winner,
         unnest(json_extract(document, '$.players[*]')) AS player,
         generate_subscripts(json_extract(document, '$.players[*]'), 1) AS player_pos
  FROM ${resolve_listed_matches} e JOIN ${shared/response_objects} USING (response_id)
), collected AS (
  SELECT *, [coalesce(CASE WHEN json_type(player -> name) LIKE '%BIGINT'
                           THEN try_cast(player ->> name AS INT) END, 0)
             FOR name IN ['player_slot', 'hero_id', 'kills', 'gold_per_min']] AS whole,
         whole[2] AS hero_id
  FROM players WHERE hero_id <> 0
), logged AS ${shared/log_events},
event_writes AS (
  SELECT 1 AS stage, 'collect' AS writer, row_number() OVER (ORDER BY run_id, pos, player_pos) AS turn,
         run_id, stated_id AS match_id, whole[1] AS slot, hero_id,
         coalesce(listed_name, 'Unknown Hero (' || hero_id || ')') AS hero_name,
         CASE WHEN json_type(winner) IS DISTINCT FROM 'BOOLEAN' THEN 'UNKNOWN'
              WHEN (winner::VARCHAR = 'true') = (slot < 128) THEN 'WIN' ELSE 'LOSS' END AS result,
         whole[3] AS kills, whole[4] AS gpm
  FROM collected LEFT JOIN ${shared/heroes} USING (hero_id)
  UNION ALL
  SELECT 2, 'stream', log_rank, NULL, match_id, player_slot, hero_id, hero_name, result, kills, gpm
  FROM logged WHERE NOT malformed
  UNION ALL
  SELECT 3, 'conform', log_rank, NULL, c.match_id, trunc((message ->> 'player_slot')::DOUBLE)::INT,
         c.hero_id, hero_name, result, c.kills, c.gpm
  FROM (FROM ${conform_events} WHERE verdict = 'accepted') c
  JOIN logged USING (log_partition, log_offset)
  JOIN ${shared/log_objects} USING (log_partition, log_offset)
), hero_writes AS (
  SELECT stage, writer, run_id AS turn, hero_id, hero_name, count(*) AS total_picks,
         count(*) FILTER (result = 'WIN') AS total_wins
  FROM event_writes WHERE stage = 1 GROUP BY ALL
  UNION ALL
  SELECT 4, 'restore', 0, hero_id, hero_name, total_picks, total_wins FROM ${restore_hero_stats_job}
)
SELECT 'events' AS table_name,
       coalesce(match_id::VARCHAR, 'None') || '_' || coalesce(slot::VARCHAR, 'None') AS doc_id,
       writer, hero_id, hero_name, result, kills, gpm, NULL AS total_picks, NULL AS total_wins
FROM event_writes QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY stage DESC, turn DESC) = 1
UNION ALL
SELECT 'hero_stats', 'hero_' || coalesce(hero_id::VARCHAR, 'None'), writer, hero_id, hero_name,
       NULL, NULL, NULL, total_picks, total_wins
FROM hero_writes QUALIFY row_number() OVER (PARTITION BY hero_id ORDER BY stage DESC, turn DESC) = 1
