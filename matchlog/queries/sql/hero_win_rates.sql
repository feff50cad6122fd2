WITH heroes AS (
  SELECT hero_name, count(*) AS picks, count(*) FILTER (result = 'WIN') AS wins,
         100 * wins / picks AS win_rate
  FROM ${shared/keyed_events} WHERE hero_name IS NOT NULL GROUP BY hero_name HAVING picks >= 20
)
SELECT row_number() OVER (ORDER BY win_rate DESC, picks DESC, hero_name)::INT AS place, *
FROM heroes QUALIFY place <= 20
