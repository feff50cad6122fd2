SELECT match_id, player_slot, hero_id,
       if(gpm IS NULL, NULL, cume_dist() OVER (PARTITION BY hero_id, gpm IS NULL ORDER BY gpm))
         AS gpm_pct,
       if(xpm IS NULL, NULL, cume_dist() OVER (PARTITION BY hero_id, xpm IS NULL ORDER BY xpm))
         AS xpm_pct,
       if(hero_damage IS NULL, NULL,
          cume_dist() OVER (PARTITION BY hero_id, hero_damage IS NULL ORDER BY hero_damage))
         AS damage_pct
FROM ${shared/current_events} WHERE hero_id <> 0
