WITH served AS ${shared/keyed_events},
teams AS (
  SELECT team FROM served WHERE team IS NOT NULL GROUP BY team ORDER BY count(*) DESC, team LIMIT 2
), shown AS (
  SELECT team, result,
         row_number() OVER (PARTITION BY team ORDER BY count(*) DESC, result)::INT AS place,
         count(*) AS events
  FROM served SEMI JOIN teams USING (team) WHERE result IS NOT NULL
  GROUP BY team, result QUALIFY place <= 3
)
SELECT *, events / sum(events) OVER (PARTITION BY team) AS share FROM shown
