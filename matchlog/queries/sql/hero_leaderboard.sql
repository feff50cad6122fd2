SELECT run_id, place, hero_id, hero_name, total_picks AS picks, total_wins AS wins,
       printf('%.1f%%', win_rate) AS win_pct,
       printf('%.1f/%.1f/%.1f', avg_kills, avg_deaths, avg_assists) AS kda_line, avg_kda
FROM ${hero_run_stats} WHERE place <= 10
