SELECT hero_name, count(*) AS events, avg(gpm) AS avg_gpm, avg(xpm) AS avg_xpm,
       avg(gpm) FILTER (result = 'WIN') AS win_gpm, avg(xpm) FILTER (result = 'WIN') AS win_xpm,
       avg(gpm) FILTER (result = 'LOSS') AS loss_gpm, avg(xpm) FILTER (result = 'LOSS') AS loss_xpm
FROM ${shared/keyed_events} WHERE hero_name IS NOT NULL GROUP BY hero_name
