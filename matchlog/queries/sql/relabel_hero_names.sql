SELECT hero_id, hero_name AS old_name, listed_name AS new_name,
       count(*) AS changed_rows, count(DISTINCT run_id) AS runs
FROM ${shared/keyed_events} JOIN ${shared/heroes} USING (hero_id)
WHERE hero_name IS DISTINCT FROM listed_name
GROUP BY ALL
