WITH RECURSIVE lowered AS (
    SELECT doc_id, [translate(w, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR w IN words] AS words
    FROM (${spaced_words})
), shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 3] FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM lowered
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON a = x.doc_id
    JOIN sizes y ON b = y.doc_id
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
), classes AS (
    SELECT doc_id, min(doc_id) OVER (PARTITION BY list(shingle ORDER BY shingle)) AS class_id FROM shingles GROUP BY doc_id
)
SELECT doc_id, n_shingles, min(other) AS component_id, coalesce(class_id, doc_id) AS class_id
FROM sizes JOIN reached USING (doc_id) LEFT JOIN classes USING (doc_id)
GROUP BY ALL
