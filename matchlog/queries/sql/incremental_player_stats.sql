SELECT account_id, player_name, count(*) AS games_played, count(*) FILTER (result = 'WIN') AS wins,
       sum(kills)::BIGINT AS total_kills, sum(deaths)::BIGINT AS total_deaths,
       sum(assists)::BIGINT AS total_assists, avg(gpm) AS avg_gpm,
       count(DISTINCT date_trunc('week', timezone('UTC', appended_at))) AS increments
FROM ${shared/log_events} GROUP BY ALL
