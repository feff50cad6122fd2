WITH RECURSIVE picks AS ${shared/lineup_heroes},
combos AS (
  SELECT match_id, radiant, won, [hero_id] AS combo FROM picks
  UNION ALL
  SELECT match_id, radiant, c.won, list_append(combo, hero_id)
  FROM combos c JOIN picks USING (match_id, radiant) WHERE hero_id > combo[-1] AND len(combo) < 5
), total AS (SELECT count(DISTINCT (match_id, radiant)) AS lineups FROM picks)
SELECT array_to_string(combo, ',') AS heroes, len(combo)::INT AS size, count(*) AS games,
       count(*) FILTER (won) AS wins, games / (FROM total) AS support
FROM combos WHERE len(combo) >= 3
GROUP BY combo HAVING games >= 3 AND games * 5000 >= (FROM total)
