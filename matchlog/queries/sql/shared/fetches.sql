-- Every landed document once.
SELECT * FROM match_documents QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1
