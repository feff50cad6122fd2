WITH documents AS (
  SELECT *, map_from_entries([
    (name, CASE WHEN json_type(document -> name) LIKE '%BIGINT'
                THEN try_cast(document ->> name AS BIGINT) END)
    FOR name IN list_distinct(json_keys(document))]) AS whole,
    CASE WHEN json_type(document -> 'players') = 'ARRAY'
         THEN json_extract(document, '$.players[*]') END AS players
  FROM ${shared/response_objects} WHERE http_status = 200
)
SELECT response_id, document IS NOT NULL AS readable,
       whole['match_id'] AS match_id, whole['start_time'] AS start_time,
       try_cast(whole['duration'] AS INT) AS duration,
       try_cast(whole['game_mode'] AS INT) AS game_mode,
       try_cast(whole['radiant_score'] AS INT) AS radiant_score,
       try_cast(whole['dire_score'] AS INT) AS dire_score,
       CASE WHEN json_type(document -> 'radiant_win') = 'BOOLEAN'
            THEN (document ->> 'radiant_win') = 'true' END AS radiant_win,
       len(players)::INT AS player_count,
       list_sum([try_cast(player ->> 'kills' AS INT) FOR player IN players
                 IF json_type(player -> 'kills') LIKE '%BIGINT'])::BIGINT AS total_kills
FROM documents
