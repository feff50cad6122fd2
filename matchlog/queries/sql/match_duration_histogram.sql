SELECT duration // 300 * 300 AS bucket_start, count(*) AS matches,
       count(*) FILTER (radiant_win) AS radiant_wins,
       count(*) FILTER (NOT radiant_win) AS dire_wins, matches / sum(matches) OVER () AS share
FROM ${shared/current_matches} WHERE duration >= 0 GROUP BY bucket_start
