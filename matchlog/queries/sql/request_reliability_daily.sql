WITH attempts AS (
  SELECT *, http_status IS NOT DISTINCT FROM 200 AS worked,
         response_id = max(response_id) OVER request AS is_last,
         first(worked) OVER (request ORDER BY response_id) AS first_worked,
         timezone('UTC', min(fetched_at) OVER request)::DATE AS request_date
  FROM match_responses
  WINDOW request AS (PARTITION BY run_id, requested_id)
)
SELECT request_date, count(*) FILTER (is_last) AS requests, count(*) AS attempts,
       count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status = 404) AS not_found,
       count(*) FILTER (http_status >= 500) AS server_errors,
       count(*) - count(http_status) AS timeouts,
       count(*) FILTER (is_last AND worked AND NOT first_worked) AS recovered,
       count(*) FILTER (is_last AND NOT worked) AS abandoned
FROM attempts GROUP BY request_date
