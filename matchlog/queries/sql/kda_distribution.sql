SELECT floor(least(kda, 50))::INT AS bucket, count(*) AS events,
       count(*) FILTER (result = 'WIN') AS wins, events / sum(events) OVER () AS share,
       sum(events) OVER (ORDER BY bucket) / sum(events) OVER () AS cumulative_share
FROM ${shared/keyed_events} WHERE isfinite(kda) AND kda >= 0 GROUP BY bucket
