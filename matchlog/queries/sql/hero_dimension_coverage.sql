WITH played AS (
  SELECT hero_id, count(*) AS picks, min("timestamp") AS first_fetched_at
  FROM ${flatten_matches} GROUP BY hero_id
)
SELECT hero_id, listed_name IS NOT NULL AS known,
       coalesce(listed_name, 'Unknown Hero (' || hero_id || ')') AS hero_name,
       coalesce(picks, 0) AS picks, first_fetched_at
FROM played FULL JOIN ${shared/heroes} USING (hero_id)
