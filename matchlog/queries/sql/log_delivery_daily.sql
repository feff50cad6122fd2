WITH delivered AS (
  SELECT e.*, key,
         epoch_us(e.appended_at) // 1000000 - epoch_us("timestamp") // 1000000 AS delay
  FROM ${shared/log_events} e JOIN event_log USING (log_partition, log_offset)
)
SELECT log_partition, timezone('UTC', appended_at)::DATE AS log_date, count(*) AS records,
       count(*) FILTER (d.malformed) AS malformed,
       count(*) FILTER (NOT d.malformed
         AND key IS DISTINCT FROM encode(coalesce(match_id::VARCHAR, 'None'))) AS miskeyed,
       count(*) FILTER (delay > 3600) AS late, max(delay) AS max_delay_seconds
FROM delivered d GROUP BY log_partition, log_date
