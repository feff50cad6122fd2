SELECT match_id, player_slot, account_id,
       involvement / nullif(sum(kills) OVER side, 0) AS kill_participation,
       coalesce(hero_damage, 0) / nullif(sum(hero_damage) OVER side, 0) AS damage_share,
       coalesce(gpm, 0) / nullif(sum(gpm) OVER side, 0) AS gold_share,
       row_number() OVER (side ORDER BY involvement DESC, coalesce(deaths, 0), player_slot)::INT
         AS side_rank
FROM (SELECT *, coalesce(kills, 0)::BIGINT + coalesce(assists, 0) AS involvement
      FROM ${shared/current_events})
WINDOW side AS (PARTITION BY match_id, radiant)
