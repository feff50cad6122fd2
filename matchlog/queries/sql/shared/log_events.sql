-- Each log record with its decoded event.
WITH records AS (
  SELECT *, map_from_entries([
    (name, CASE WHEN json_type(message -> name) LIKE '%BIGINT'
                THEN try_cast(message ->> name AS BIGINT) END)
    FOR name IN list_distinct(json_keys(message))]) AS whole
  FROM ${shared/log_objects}
)
SELECT log_partition, log_offset, message IS NULL AS malformed,
       CASE WHEN regexp_matches(message ->> 'timestamp', '^\d{4}-\d\d-\d\dT')
            THEN try_cast(message ->> 'timestamp' AS TIMESTAMPTZ) END AS "timestamp",
       message ->> 'event_type' AS event_type,
       whole['match_id'] AS match_id,
       try_cast(whole['duration'] AS INT) AS duration,
       try_cast(whole['game_mode'] AS INT) AS game_mode,
       try_cast(whole['radiant_score'] AS INT) AS radiant_score,
       try_cast(whole['dire_score'] AS INT) AS dire_score,
       CASE WHEN json_type(message -> 'radiant_win') = 'BOOLEAN'
            THEN (message ->> 'radiant_win') = 'true' END AS radiant_win,
       whole['account_id'] AS account_id,
       message ->> 'player_name' AS player_name,
       try_cast(whole['player_slot'] AS INT) AS player_slot,
       message ->> 'team' AS team,
       message ->> 'result' AS result,
       try_cast(whole['hero_id'] AS INT) AS hero_id,
       message ->> 'hero_name' AS hero_name,
       try_cast(whole['kills'] AS INT) AS kills,
       try_cast(whole['deaths'] AS INT) AS deaths,
       try_cast(whole['assists'] AS INT) AS assists,
       CASE WHEN json_type(message -> 'kda') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(message ->> 'kda' AS DOUBLE) END AS kda,
       try_cast(whole['gpm'] AS INT) AS gpm,
       try_cast(whole['xpm'] AS INT) AS xpm,
       try_cast(whole['hero_damage'] AS INT) AS hero_damage,
       try_cast(whole['hero_healing'] AS INT) AS hero_healing,
       try_cast(whole['tower_damage'] AS INT) AS tower_damage,
       try_cast(whole['last_hits'] AS INT) AS last_hits,
       try_cast(whole['denies'] AS INT) AS denies,
       try_cast(whole['level'] AS INT) AS level,
       appended_at, value,
       row_number() OVER (ORDER BY appended_at, log_partition, log_offset) AS log_rank
FROM records
