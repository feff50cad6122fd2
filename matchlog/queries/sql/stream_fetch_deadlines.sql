SELECT l.run_id, pos, match_id, count(response_id) AS attempts,
       min(fetched_at) FILTER (http_status = 200) AS answered_at,
       CASE WHEN answered_at IS NOT NULL THEN 'answered'
            WHEN attempts > 0 THEN 'failed' ELSE 'silent' END AS outcome
FROM match_listings l
LEFT JOIN match_responses r
  ON r.run_id = l.run_id AND requested_id = match_id
 AND fetched_at BETWEEN listed_at AND listed_at + INTERVAL 5 MINUTES
WHERE pos < 50 AND match_id IS NOT NULL
GROUP BY l.run_id, pos, match_id
