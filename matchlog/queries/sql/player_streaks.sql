WITH games AS (
  SELECT account_id, result,
         row_number() OVER (PARTITION BY account_id ORDER BY "timestamp", event_id) AS game,
         game - row_number() OVER (PARTITION BY account_id, result ORDER BY "timestamp", event_id)
           AS streak
  FROM ${shared/current_events}
  WHERE account_id IS NOT NULL AND "timestamp" IS NOT NULL AND result IN ('WIN', 'LOSS')
), streaks AS (
  SELECT account_id, result, count(*) AS n, max(game) AS last_game
  FROM games GROUP BY account_id, result, streak
)
SELECT account_id, sum(n)::BIGINT AS games, max(if(result = 'WIN', n, 0)) AS longest_win_streak,
       max(if(result = 'LOSS', n, 0)) AS longest_loss_streak,
       arg_max(result, last_game) AS current_result, arg_max(n, last_game) AS current_streak
FROM streaks GROUP BY account_id
