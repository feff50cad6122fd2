WITH listed AS (
  SELECT match_id, max(listed_at) AS last_listed_at,
         (SELECT count(*) FROM match_responses WHERE requested_id = match_id) AS attempts
  FROM match_listings WHERE match_id IS NOT NULL GROUP BY match_id
), latest AS (
  SELECT requested_id, document,
         len([hero FOR hero IN json_extract(document, '$.players[*].hero_id')
              IF json_type(hero) LIKE '%BIGINT' AND try_cast(hero AS INT) <> 0]) AS picks
  FROM ${shared/response_objects} WHERE usable
  QUALIFY row_number() OVER (PARTITION BY requested_id
                             ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT match_id,
       CASE WHEN attempts = 0 THEN 'never_requested' WHEN document IS NULL THEN 'no_document'
            WHEN picks < 10 THEN 'missing_players'
            WHEN json_type(document -> 'radiant_win') IS DISTINCT FROM 'BOOLEAN'
              THEN 'unknown_winner' END AS reason,
       attempts, last_listed_at
FROM listed LEFT JOIN latest ON requested_id = match_id
WHERE reason IS NOT NULL
