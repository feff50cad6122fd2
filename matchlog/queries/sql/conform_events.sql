WITH records AS ${shared/log_objects},
written AS (
  SELECT *, message ->> name AS text, json_type(message -> name) AS kind,
         kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           OR regexp_full_match(text, '-?\d+(\.\d+)?') AS is_number
  FROM (SELECT log_partition, log_offset, message, unnest(json_keys(message)) AS name FROM records)
), failures AS (
  SELECT log_partition, log_offset, string_agg(name, ',' ORDER BY name) AS bad_fields
  FROM written
  JOIN (DESCRIBE SELECT * EXCLUDE (event_id, run_id) FROM player_events) ON column_name = name
  WHERE kind <> 'NULL' AND NOT CASE column_type
    WHEN 'VARCHAR' THEN kind NOT IN ('ARRAY', 'OBJECT')
    WHEN 'BOOLEAN' THEN text IN ('true', 'false')
    WHEN 'DOUBLE' THEN is_number
    WHEN 'INTEGER' THEN is_number AND try_cast(trunc(try_cast(text AS DOUBLE)) AS INT) IS NOT NULL
    WHEN 'BIGINT' THEN is_number AND try_cast(split_part(text, '.', 1) AS BIGINT) IS NOT NULL
    ELSE text LIKE '____-__-__T%' AND try_cast(text AS TIMESTAMPTZ) IS NOT NULL END
  GROUP BY ALL
), judged AS (
  SELECT *, CASE WHEN bad_fields IS NULL THEN message END AS event
  FROM records LEFT JOIN failures USING (log_partition, log_offset)
)
SELECT log_partition, log_offset,
       CASE WHEN message IS NULL THEN 'malformed'
            WHEN event IS NULL THEN 'rejected' ELSE 'accepted' END AS verdict,
       bad_fields,
       split_part(event ->> 'match_id', '.', 1)::BIGINT AS match_id,
       trunc((event ->> 'hero_id')::DOUBLE)::INT AS hero_id,
       trunc((event ->> 'kills')::DOUBLE)::INT AS kills,
       trunc((event ->> 'gpm')::DOUBLE)::INT AS gpm,
       (event ->> 'kda')::DOUBLE AS kda,
       (event ->> 'radiant_win')::BOOLEAN AS radiant_win
FROM judged
