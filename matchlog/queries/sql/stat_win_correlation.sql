SELECT game_mode, metric, count(*) AS samples, avg(value) FILTER (won) AS win_mean,
       avg(value) FILTER (NOT won) AS loss_mean,
       if(min(value) < max(value) AND min(won) < max(won), corr(value, won::INT), NULL)
         AS correlation
FROM ${shared/current_events}
  UNPIVOT (value FOR metric IN (kills, deaths, assists, gpm, xpm, hero_damage, hero_healing,
                                tower_damage, last_hits, denies, level))
WHERE result IN ('WIN', 'LOSS') GROUP BY ALL
