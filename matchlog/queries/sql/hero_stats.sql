SELECT hero_id, hero_name, count(*) AS total_picks, count(*) FILTER (result = 'WIN') AS total_wins,
       round(100 * sum(kills) / count(kills)) / 100 AS avg_kills,
       round(100 * sum(deaths) / count(deaths)) / 100 AS avg_deaths,
       round(100 * sum(assists) / count(assists)) / 100 AS avg_assists,
       round(avg(round(100 * kda)) FILTER (isfinite(kda))) / 100 AS avg_kda,
       round(100 * sum(gpm) / count(gpm)) / 100 AS avg_gpm,
       round(100 * sum(xpm) / count(xpm)) / 100 AS avg_xpm,
       round(100 * sum(hero_damage) / count(hero_damage)) / 100 AS avg_hero_damage,
       round(100 * sum(tower_damage) / count(tower_damage)) / 100 AS avg_tower_damage,
       round(100 * sum(last_hits) / count(last_hits)) / 100 AS avg_last_hits,
       round(100 * sum(duration) / count(duration)) / 100 AS avg_duration,
       round(10000 * total_wins / total_picks) / 100 AS win_rate,
       TIMESTAMPTZ '2025-05-01 00:00:00+00' AS "timestamp"
FROM player_events GROUP BY hero_id, hero_name
