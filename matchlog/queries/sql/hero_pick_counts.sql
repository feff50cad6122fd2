SELECT row_number() OVER (ORDER BY count(*) DESC, hero_name)::INT AS place,
       hero_name, count(*) AS events
FROM ${shared/keyed_events} WHERE hero_name IS NOT NULL
GROUP BY hero_name QUALIFY place <= 20
