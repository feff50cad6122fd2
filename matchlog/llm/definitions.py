"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
  SELECT true AS is_item, item_id AS id, text FROM benchmark
  UNION SELECT false, doc_id, text FROM documents
), terms AS (
  SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS terms FROM texts
), shingles AS (
  SELECT DISTINCT is_item, id,
    unnest([array_to_string(terms[i:i + 4], ' ') FOR i IN range(1, greatest(len(terms) - 3, 2))])
      AS shingle
  FROM terms WHERE len(terms) > 0
), items AS (
  SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
)
SELECT shingles.id AS doc_id, items.id AS item_id, count(*) / size AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY shingles.id, items.id, size
HAVING containment >= 0.8
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
  SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
    unnest([array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) - 18)]) AS passage
  FROM texts
), judged AS (
  SELECT *, passage IS NOT NULL
    AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
  FROM words
), covered AS (
  SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
  FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
  sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
