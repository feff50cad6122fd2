SELECT hero_id, count(*) FILTER (duration < 1800) AS short_picks,
       count(*) FILTER (duration BETWEEN 1800 AND 2699) AS medium_picks,
       count(*) FILTER (duration >= 2700) AS long_picks,
       100 * avg(won::INT) FILTER (duration < 1800) AS short_win_rate,
       100 * avg(won::INT) FILTER (duration BETWEEN 1800 AND 2699) AS medium_win_rate,
       100 * avg(won::INT) FILTER (duration >= 2700) AS long_win_rate
FROM ${shared/current_events}
WHERE duration > 0 AND hero_id <> 0 AND result IN ('WIN', 'LOSS') GROUP BY hero_id
