SELECT row_number() OVER (ORDER BY total_picks DESC, hero_id, hero_name)::INT AS place,
       hero_id, hero_name, total_picks, win_rate
FROM ${hero_stats} QUALIFY place <= 10
