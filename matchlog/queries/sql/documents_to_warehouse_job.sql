WITH events AS (
  SELECT *, row_number() OVER (PARTITION BY match_id, player_slot
                               ORDER BY fetch_id DESC, player_pos DESC) = 1 AS served
  FROM ${flatten_matches}
)
SELECT hero_id, hero_name, count(*) AS total_picks, count(*) FILTER (result = 'WIN') AS total_wins,
       round(10000 * total_wins / total_picks) / 100 AS win_rate,
       count(*) FILTER (served) AS served_picks,
       count(*) FILTER (served AND result = 'WIN') AS served_wins
FROM events GROUP BY hero_id, hero_name
