-- Each response's body if the request succeeded with a JSON object, and the match that it states.
SELECT *, coalesce(len(json_keys(document)) > 0, false) AS usable,
       CASE WHEN json_type(document -> 'match_id') LIKE '%BIGINT'
            THEN try_cast(document ->> 'match_id' AS BIGINT) END AS stated_id
FROM (
  SELECT *, CASE WHEN http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT'
                 THEN try_cast(body AS JSON) END AS document
  FROM match_responses
)
