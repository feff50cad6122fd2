WITH firsts AS (
  SELECT timezone('UTC', fetched_at)::DATE AS fetch_date,
         CASE WHEN start_time > 0
              THEN epoch_us(fetched_at) // 1000000 - start_time - duration END AS lag
  FROM match_documents WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, fetch_id) = 1
)
SELECT fetch_date, count(*) AS matches, count(*) - count(lag) AS unknown_lag,
       count(*) FILTER (lag > 900) AS late_matches,
       list(lag ORDER BY lag)[(count(lag) + 1) // 2] AS p50_lag,
       list(lag ORDER BY lag)[(count(lag) * 19 + 19) // 20] AS p95_lag,
       max(lag) AS max_lag
FROM firsts GROUP BY fetch_date
