WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           translate(shingle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (
        SELECT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
                               FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM document_words
        WHERE len(words) > 0
    )
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a
    JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    JOIN sizes x ON x.doc_id = a.doc_id
    JOIN sizes y ON y.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, x.n_shingles, y.n_shingles
    HAVING 100 * count(*) >= 75 * (x.n_shingles + y.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT r.doc_id, l.other FROM reachable r JOIN links l ON l.doc_id = r.reached
)
SELECT doc_id, n_shingles,
       (SELECT min(reached) FROM reachable r WHERE r.doc_id = s.doc_id) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sizes s
