WITH picks AS ${shared/lineup_heroes},
usual AS (SELECT hero_id, 100 * avg(won::INT) AS rate FROM picks GROUP BY hero_id)
SELECT a.hero_id, b.hero_id AS enemy_id, count(*) AS meetings, count(*) FILTER (a.won) AS wins,
       100 * wins / meetings AS win_rate, win_rate / nullif(rate, 0) AS lift
FROM picks a JOIN usual USING (hero_id)
JOIN picks b ON a.match_id = b.match_id AND a.radiant <> b.radiant AND a.hero_id <> b.hero_id
GROUP BY a.hero_id, b.hero_id, rate
