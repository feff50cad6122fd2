SELECT row_number() OVER (ORDER BY avg_kda DESC, account_id, player_name)::INT AS place,
       account_id, player_name, games_played, avg_kda, win_rate
FROM ${player_performance} QUALIFY place <= 10
