WITH RECURSIVE links AS MATERIALIZED ${shared/teammate_links},
voters AS (FROM links UNION ALL SELECT source, source, max(weight) FROM links GROUP BY source),
labels(pass, account_id, community_id) AS (
  SELECT DISTINCT 0, source, source FROM links
  UNION ALL
  SELECT pass + 1, target, first(community_id ORDER BY votes DESC, community_id)
  FROM (SELECT pass, target, community_id, sum(weight) AS votes
        FROM labels JOIN voters ON source = account_id WHERE pass < 10 GROUP BY ALL)
  GROUP BY pass, target
)
SELECT account_id, community_id, count(*) OVER (PARTITION BY community_id) AS community_size
FROM labels WHERE pass = 10
