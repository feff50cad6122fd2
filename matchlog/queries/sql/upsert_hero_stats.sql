SELECT 'hero_' || coalesce(hero_id::VARCHAR, 'None') AS doc_id,
       hero_id, hero_name, run_id, total_picks, total_wins, win_rate
FROM ${hero_run_stats}
QUALIFY row_number() OVER (PARTITION BY hero_id ORDER BY run_id DESC, place DESC) = 1
