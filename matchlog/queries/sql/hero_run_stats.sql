SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, min(event_id))::INT AS place,
       max(max("timestamp")) OVER (PARTITION BY run_id) AS "timestamp",
       hero_id, hero_name, count(*) AS total_picks, count(*) FILTER (result = 'WIN') AS total_wins,
       printf('%.2f', total_wins / total_picks * 100)::DOUBLE AS win_rate,
       printf('%.2f', coalesce(sum(kills), 0) / total_picks)::DOUBLE AS avg_kills,
       printf('%.2f', coalesce(sum(deaths), 0) / total_picks)::DOUBLE AS avg_deaths,
       printf('%.2f', coalesce(sum(assists), 0) / total_picks)::DOUBLE AS avg_assists,
       printf('%.2f', sum(if(isfinite(kda), round(100 * kda), 0)) / 100 / total_picks)::DOUBLE
         AS avg_kda,
       printf('%.2f', coalesce(sum(gpm), 0) / total_picks)::DOUBLE AS avg_gpm,
       printf('%.2f', coalesce(sum(xpm), 0) / total_picks)::DOUBLE AS avg_xpm,
       printf('%.2f', coalesce(sum(hero_damage), 0) / total_picks)::DOUBLE AS avg_hero_damage,
       printf('%.2f', coalesce(sum(duration), 0) / total_picks)::DOUBLE AS avg_duration
FROM player_events GROUP BY run_id, hero_id, hero_name
