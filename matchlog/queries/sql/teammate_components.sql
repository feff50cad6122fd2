WITH RECURSIVE links AS MATERIALIZED ${shared/teammate_links},
lowest(account_id, component_id) USING KEY (account_id) AS (
  SELECT DISTINCT source, source FROM links
  UNION ALL
  SELECT target, min(changed.component_id)
  FROM lowest changed JOIN links ON source = changed.account_id
  JOIN recurring.lowest known ON known.account_id = target
  WHERE changed.component_id < known.component_id GROUP BY target
)
SELECT account_id, (SELECT count(*) FROM links WHERE source = account_id) AS links,
       component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM lowest
