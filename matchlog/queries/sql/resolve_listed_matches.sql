WITH responses AS ${shared/response_objects},
entries AS (
  SELECT b.run_id, pos, match_id,
         count(r.response_id) AS attempts, max(r.response_id) AS response_id
  FROM ${select_match_batch} b
  LEFT JOIN responses r ON r.run_id = b.run_id AND r.requested_id = b.match_id
  GROUP BY ALL
), outcomes AS (
  SELECT e.*,
         CASE WHEN response_id IS NULL THEN 'no_response'
              WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
              WHEN usable THEN 'collected' ELSE 'bad_body' END AS outcome
  FROM entries e LEFT JOIN responses USING (response_id)
)
SELECT *, outcome = 'collected'
          AND row_number() OVER (PARTITION BY match_id, outcome ORDER BY run_id, pos) > 1 AS refetch
FROM outcomes
