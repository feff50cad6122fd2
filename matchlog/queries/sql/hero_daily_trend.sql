WITH picked AS (FROM ${shared/current_events} WHERE hero_id <> 0 AND event_date IS NOT NULL),
daily AS (
  SELECT hero_id, event_date, count(event_id) AS picks, count(*) FILTER (won) AS wins
  FROM (SELECT hero_id, unnest((SELECT list(DISTINCT event_date) FROM picked)) AS event_date
        FROM (SELECT DISTINCT hero_id FROM picked))
  LEFT JOIN picked USING (hero_id, event_date) GROUP BY ALL
)
SELECT hero_id, event_date, picks, picks / sum(picks) OVER (PARTITION BY event_date) AS pick_share,
       (sum(picks) OVER last_week)::BIGINT AS picks_7d,
       (sum(wins) OVER last_week)::BIGINT AS wins_7d,
       100 * wins_7d / nullif(picks_7d, 0) AS win_rate_7d
FROM daily
WINDOW last_week AS (PARTITION BY hero_id ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING)
