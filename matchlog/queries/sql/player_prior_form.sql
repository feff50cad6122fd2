SELECT match_id, player_slot, account_id, row_number() OVER career - 1 AS prior_games,
       if(hero_id <> 0,
          row_number() OVER (PARTITION BY account_id, hero_id ORDER BY "timestamp", event_id) - 1,
          NULL) AS prior_hero_games,
       count(*) FILTER (won) OVER recent AS recent_wins, avg(gpm) OVER recent AS recent_gpm,
       (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER career)) // 1000000 AS rest_seconds
FROM ${shared/current_events} WHERE account_id IS NOT NULL AND "timestamp" IS NOT NULL
WINDOW career AS (PARTITION BY account_id ORDER BY "timestamp", event_id),
       recent AS (PARTITION BY account_id ORDER BY "timestamp", event_id
                  ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
