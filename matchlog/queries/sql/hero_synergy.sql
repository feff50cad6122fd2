WITH picks AS ${shared/lineup_heroes},
own AS (SELECT hero_id, count(*) AS n, 100 * avg(won::INT) AS rate FROM picks GROUP BY hero_id),
pairs AS (
  SELECT a.hero_id AS hero_a, b.hero_id AS hero_b, count(*) AS games,
         count(*) FILTER (a.won) AS wins, 100 * wins / games AS win_rate
  FROM picks a JOIN picks b USING (match_id, radiant) WHERE a.hero_id < b.hero_id
  GROUP BY hero_a, hero_b
)
SELECT pairs.*,
       games * (SELECT count(DISTINCT (match_id, radiant)) FROM picks) / (a.n * b.n) AS pick_lift,
       win_rate / nullif((a.rate + b.rate) / 2, 0) AS win_lift
FROM pairs JOIN own a ON a.hero_id = hero_a JOIN own b ON b.hero_id = hero_b
