SELECT timezone('UTC', "timestamp")::DATE AS event_date, game_mode, count(*) AS total_matches,
       round(sum(duration) / count(duration)) AS avg_duration_seconds,
       count(*) FILTER (radiant_win) AS radiant_wins,
       count(*) FILTER (NOT radiant_win) AS dire_wins,
       round(100 * sum(radiant_score) / count(radiant_score)) / 100 AS avg_radiant_score,
       round(100 * sum(dire_score) / count(dire_score)) / 100 AS avg_dire_score,
       max(duration) AS longest_match, min(duration) AS shortest_match
FROM ${shared/current_matches} GROUP BY ALL
