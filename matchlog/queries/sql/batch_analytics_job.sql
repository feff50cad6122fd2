WITH events AS ${shared/log_events},
matches AS (FROM events QUALIFY log_rank = max(log_rank) OVER (PARTITION BY match_id))
SELECT (SELECT count(*) FROM events) AS total_events,
       (SELECT count(DISTINCT (hero_id, hero_name)) FROM events) AS unique_heroes,
       (SELECT count(DISTINCT (account_id, player_name)) FROM events) AS unique_players,
       count(*) AS total_matches,
       round(sum(duration) / count(duration)) AS avg_duration_seconds,
       count(*) FILTER (radiant_win) AS radiant_wins,
       count(*) FILTER (NOT radiant_win) AS dire_wins,
       round(100 * sum(radiant_score) / count(radiant_score)) / 100 AS avg_radiant_score,
       round(100 * sum(dire_score) / count(dire_score)) / 100 AS avg_dire_score,
       max(duration) AS longest_match, min(duration) AS shortest_match
FROM matches HAVING count(*) > 0
