SELECT grouping(hero_id, game_mode, team)::INT AS rolled_up, hero_id, game_mode, team,
       count(*) AS picks, count(*) FILTER (won) AS wins, count(DISTINCT match_id) AS matches,
       count(DISTINCT account_id) AS accounts, avg(gpm) AS avg_gpm
FROM ${shared/current_events} GROUP BY CUBE (hero_id, game_mode, team) HAVING picks > 0
