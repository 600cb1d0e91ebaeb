WITH texts AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT *, false AS is_item FROM documents UNION ALL BY NAME SELECT *, true AS is_item FROM benchmark)
), wanted AS (
    SELECT item_id, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM (SELECT *, least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0)
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM wanted)) AS size FROM texts WHERE NOT is_item)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(first, first + size)) AS place FROM windows JOIN wanted USING (passage))
    GROUP BY doc_id
)
SELECT
    doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
