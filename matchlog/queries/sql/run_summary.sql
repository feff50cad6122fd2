SELECT (SELECT count(DISTINCT fetch_id) FROM match_documents) AS total_matches,
       count(*) AS total_events,
       count(DISTINCT (hero_id, hero_name)) AS unique_heroes,
       count(DISTINCT (account_id, player_name)) AS unique_players
FROM ${flatten_matches}
