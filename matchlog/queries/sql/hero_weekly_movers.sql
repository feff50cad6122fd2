WITH weekly AS (
  SELECT week_start, hero_id, count(*) AS n FROM ${shared/current_events}
  WHERE hero_id <> 0 AND week_start IS NOT NULL GROUP BY ALL
), totals AS (SELECT week_start, sum(n) AS total FROM weekly GROUP BY week_start),
moves AS (
  SELECT week_start, hero_id, coalesce(n, 0) AS picks, coalesce(earlier_n, 0) AS previous_picks,
         total, earlier_total, picks * earlier_total - previous_picks * total AS change
  FROM weekly
  FULL JOIN (SELECT week_start + 7 AS week_start, hero_id, n AS earlier_n FROM weekly)
    USING (week_start, hero_id)
  JOIN totals USING (week_start)
  JOIN (SELECT week_start + 7 AS week_start, total AS earlier_total FROM totals) USING (week_start)
)
SELECT week_start, if(change > 0, 'up', 'down') AS direction,
       row_number() OVER (PARTITION BY week_start, direction
                          ORDER BY abs(change) DESC, hero_id)::INT AS place,
       hero_id, picks, previous_picks, picks / total AS share,
       previous_picks / earlier_total AS previous_share
FROM moves WHERE change <> 0 QUALIFY place <= 5
