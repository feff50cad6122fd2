WITH events AS (FROM ${shared/keyed_events} WHERE "timestamp" IS NOT NULL),
teams AS (
  SELECT team, count(*) AS events FROM events WHERE team IS NOT NULL
  GROUP BY team ORDER BY events DESC, team LIMIT 2
), buckets AS (
  SELECT 'hero' AS panel, '' AS parent, hero_name AS term, count(*) AS events
  FROM events GROUP BY ALL
  UNION ALL SELECT 'team', '', team, events FROM teams
  UNION ALL SELECT 'team_result', team, result, count(*)
  FROM events SEMI JOIN teams USING (team) GROUP BY ALL
), shown AS (
  SELECT panel, parent, term,
         row_number() OVER (PARTITION BY panel, parent ORDER BY events DESC, term)::INT AS place,
         events
  FROM buckets WHERE term IS NOT NULL QUALIFY place <= if(panel = 'hero', 20, 3)
)
SELECT *, events / sum(events) OVER (PARTITION BY panel, parent) AS share FROM shown
