WITH documents AS (FROM ${shared/response_objects} WHERE document IS NOT NULL),
objects AS (
  SELECT response_id, fetched_at, 'match' AS scope, document AS object FROM documents
  UNION ALL
  SELECT response_id, fetched_at, 'player', unnest(json_extract(document, '$.players[*]'))
  FROM documents
), fields AS (
  SELECT response_id, fetched_at, scope, unnest(json_keys(object)) AS field,
         unnest(json_type(object, '$.*')) AS kind
  FROM objects WHERE json_type(object) = 'OBJECT'
)
SELECT scope, field,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       count(*) AS occurrences, count(DISTINCT response_id) AS documents,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields GROUP BY ALL
