WITH spans AS (
  SELECT start_time AS begins, start_time + duration AS ends FROM ${shared/current_documents}
  WHERE start_time BETWEEN 1 AND 4000000000 AND duration BETWEEN 1 AND 86400
), pieces AS (SELECT *, unnest(range(begins // 3600 * 3600, ends, 3600)) AS hour FROM spans),
crowds AS (
  SELECT hour, count(*) AS running
  FROM (SELECT DISTINCT hour, greatest(begins, hour) AS instant FROM pieces)
  JOIN pieces USING (hour)
  WHERE begins <= instant AND instant < ends GROUP BY hour, instant
)
SELECT to_timestamp(hour) AS hour_start, count(*) FILTER (begins >= hour) AS started,
       count(*) AS active, (SELECT max(running) FROM crowds c WHERE c.hour = p.hour) AS peak,
       sum(least(ends, hour + 3600) - greatest(begins, hour))::BIGINT AS match_seconds
FROM pieces p GROUP BY hour
