WITH entries AS (
  SELECT * EXCLUDE (players), unnest(players) AS p, generate_subscripts(players, 1) - 1 AS pos
  FROM ${shared/fetches}
)
SELECT fetch_id, pos::INT AS player_pos, fetched_at AS "timestamp", 'MATCH_END' AS event_type,
       match_id, coalesce(duration, 0) AS duration, coalesce(game_mode, 0) AS game_mode,
       coalesce(radiant_score, 0) AS radiant_score, coalesce(dire_score, 0) AS dire_score,
       radiant_win, p.account_id AS account_id,
       coalesce(nullif(p.personaname, ''), 'Anonymous') AS player_name,
       coalesce(p.player_slot, 0) AS player_slot,
       if(player_slot < 128, 'Radiant', 'Dire') AS team,
       CASE radiant_win = (player_slot < 128)
            WHEN true THEN 'WIN' WHEN false THEN 'LOSS' ELSE 'UNKNOWN' END AS result,
       p.hero_id AS hero_id,
       coalesce(listed_name, 'Unknown Hero (' || p.hero_id || ')') AS hero_name,
       coalesce(p.kills, 0) AS kills, coalesce(p.deaths, 0) AS deaths,
       coalesce(p.assists, 0) AS assists,
       printf('%.2f', (kills::BIGINT + assists) / greatest(deaths, 1))::DOUBLE AS kda,
       coalesce(p.gold_per_min, 0) AS gpm, coalesce(p.xp_per_min, 0) AS xpm,
       coalesce(p.hero_damage, 0) AS hero_damage, coalesce(p.hero_healing, 0) AS hero_healing,
       coalesce(p.tower_damage, 0) AS tower_damage, coalesce(p.last_hits, 0) AS last_hits,
       coalesce(p.denies, 0) AS denies, coalesce(p.level, 0) AS level
FROM entries LEFT JOIN ${shared/heroes} h ON h.hero_id = p.hero_id
WHERE p.hero_id <> 0
