-- The acceptable elements of every snapshot.
WITH arrays AS (
  SELECT *, json_extract(try_cast(body AS JSON), '$[*]') AS elements FROM hero_snapshots
), elements AS (
  SELECT snapshot_id, saved_at, unnest(elements) AS e, generate_subscripts(elements, 1) AS position
  FROM arrays
)
SELECT 'hero_' || coalesce(e ->> 'hero_id', 'None') AS doc_id, snapshot_id, saved_at, position,
       try_cast(e ->> 'timestamp' AS TIMESTAMPTZ) AS "timestamp",
       unnest(from_json(e, '{"hero_id": "INT", "hero_name": "VARCHAR", "total_picks": "BIGINT",
         "total_wins": "BIGINT", "win_rate": "DOUBLE", "avg_kills": "DOUBLE",
         "avg_deaths": "DOUBLE", "avg_assists": "DOUBLE", "avg_kda": "DOUBLE", "avg_gpm": "DOUBLE",
         "avg_xpm": "DOUBLE", "avg_hero_damage": "DOUBLE", "avg_duration": "DOUBLE"}'))
FROM elements
WHERE json_exists(e, '$.hero_id') AND list_bool_and([
  CASE WHEN json_type(e -> name) = 'NULL' THEN true
       WHEN name = 'timestamp' THEN try_cast(e ->> name AS TIMESTAMPTZ) IS NOT NULL
       WHEN name = 'hero_name' THEN json_type(e -> name) = 'VARCHAR'
       WHEN name IN ('hero_id', 'total_picks', 'total_wins')
         THEN json_type(e -> name) LIKE '%BIGINT' AND try_cast(e ->> name AS INT) IS NOT NULL
       WHEN name = 'win_rate' OR name LIKE 'avg%'
         THEN json_type(e -> name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       ELSE true END
  FOR name IN json_keys(e)])
