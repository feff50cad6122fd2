SELECT match_id, count(*) AS players,
       count(*) FILTER (player_slot NOT BETWEEN 0 AND 4 AND player_slot NOT BETWEEN 128 AND 132)
         AS bad_slots,
       count(*) FILTER (coalesce(hero_id, 0) = 0) AS unpicked,
       count(account_id) - count(DISTINCT account_id) AS repeated_accounts,
       count(DISTINCT (duration, game_mode, radiant_score, dire_score, radiant_win))
         AS header_versions,
       count(*) FILTER (team IS DISTINCT FROM if(radiant, 'Radiant', 'Dire')) AS wrong_team,
       count(*) FILTER (result IS DISTINCT FROM CASE radiant_win = radiant
         WHEN true THEN 'WIN' WHEN false THEN 'LOSS' ELSE 'UNKNOWN' END) AS wrong_result,
       count(*) FILTER (
         (abs(kda - (kills::BIGINT + assists) / if(deaths < 1, 1, deaths)) <= 0.00501) IS NOT TRUE)
         AS wrong_kda,
       players = 10 AND header_versions = 1
         AND bad_slots + unpicked + repeated_accounts + wrong_team + wrong_result + wrong_kda = 0
         AS sound
FROM ${shared/current_events} GROUP BY match_id
