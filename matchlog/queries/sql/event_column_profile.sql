WITH cells AS (
  SELECT column_name, value, count(*) AS copies
  FROM (SELECT COLUMNS(* EXCLUDE (kda))::VARCHAR, (kda + 0)::VARCHAR AS kda FROM player_events)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  GROUP BY ALL
)
SELECT column_name, coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_count,
       min(try_cast(value AS BIGINT)) FILTER (column_type IN ('INTEGER', 'BIGINT')) AS min_value,
       max(try_cast(value AS BIGINT)) FILTER (column_type IN ('INTEGER', 'BIGINT')) AS max_value
FROM (DESCRIBE SELECT * EXCLUDE (event_id, run_id) FROM player_events)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
