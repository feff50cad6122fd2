-- The document landed last for every known match.
SELECT * FROM match_documents WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetch_id DESC) = 1
