SELECT run_id, pos, match_id FROM match_listings
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY pos) <= 50
