SELECT
    table_name,
    array_to_string([coalesce(part, '<null>') FOR part IN key], '|') AS key_text,
    count(*) AS row_count,
    count(DISTINCT contents) AS distinct_rows
FROM (${raw_rows})
GROUP BY table_name, key
HAVING row_count > 1 OR list_count(key) < len(key)
