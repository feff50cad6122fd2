WITH played AS (
  SELECT DISTINCT match_id, start_time, duration, unnest(players).account_id AS account_id
  FROM ${shared/current_documents} WHERE start_time BETWEEN 1 AND 4000000000 AND duration >= 0
), marked AS (
  SELECT *, coalesce(start_time > 1800 + max(start_time + duration) OVER (
    PARTITION BY account_id ORDER BY start_time, match_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
  FROM played WHERE account_id IS NOT NULL
), numbered AS (
  SELECT *, sum(opens::INT) OVER (
    PARTITION BY account_id ORDER BY start_time, match_id)::INT AS session_no
  FROM marked
)
SELECT account_id, session_no, to_timestamp(min(start_time)) AS started_at,
       to_timestamp(max(start_time + duration)) AS ended_at, count(*) AS matches,
       sum(duration)::BIGINT AS play_seconds
FROM numbered GROUP BY ALL
