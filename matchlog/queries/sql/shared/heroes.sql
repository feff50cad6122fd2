-- The hero dimension.
SELECT id AS hero_id, arg_max(localized_name, pos) AS listed_name
FROM (FROM hero_catalog UNION ALL FROM hero_fallback WHERE NOT EXISTS (FROM hero_catalog))
GROUP BY id
