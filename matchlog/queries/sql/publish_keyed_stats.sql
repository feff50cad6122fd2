SELECT * EXCLUDE (win_rate, avg_kda) FROM ${shared/published_stats}
