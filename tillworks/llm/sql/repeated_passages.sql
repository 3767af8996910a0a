WITH windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS start,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS run
    FROM document_words
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place, true AS gone FROM repeats
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM document_words
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN placed USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
