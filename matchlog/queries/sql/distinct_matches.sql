SELECT match_id, arg_max_null(duration, event_id) AS duration,
       arg_max_null(radiant_win, event_id) AS radiant_win,
       arg_max_null(radiant_score, event_id) AS radiant_score,
       arg_max_null(dire_score, event_id) AS dire_score, count(*) AS event_rows,
       count(DISTINCT (duration, radiant_win, radiant_score, dire_score)) AS versions
FROM player_events GROUP BY match_id
