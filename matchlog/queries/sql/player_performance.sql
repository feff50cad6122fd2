SELECT account_id, player_name, count(*) AS games_played, count(*) FILTER (result = 'WIN') AS wins,
       round(100 * sum(kills) / count(kills)) / 100 AS avg_kills,
       round(100 * sum(deaths) / count(deaths)) / 100 AS avg_deaths,
       round(100 * sum(assists) / count(assists)) / 100 AS avg_assists,
       round(avg(round(100 * kda)) FILTER (isfinite(kda))) / 100 AS avg_kda,
       round(100 * sum(gpm) / count(gpm)) / 100 AS avg_gpm,
       round(100 * sum(xpm) / count(xpm)) / 100 AS avg_xpm,
       sum(kills)::BIGINT AS total_kills, sum(deaths)::BIGINT AS total_deaths,
       sum(assists)::BIGINT AS total_assists,
       round(10000 * wins / games_played) / 100 AS win_rate
FROM player_events GROUP BY account_id, player_name
