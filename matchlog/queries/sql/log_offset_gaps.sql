SELECT log_partition, lag(log_offset) OVER rising + 1 AS first_missing,
       log_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing,
       lag(appended_at) OVER rising AS before_at, appended_at AS after_at
FROM event_log
WINDOW rising AS (PARTITION BY log_partition ORDER BY log_offset)
QUALIFY missing > 0
