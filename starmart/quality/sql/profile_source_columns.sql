SELECT
    table_name, column_name,
    count(contents) AS row_count,
    count(DISTINCT contents) AS distinct_rows,
    row_count - count(contents[ordinal_position]) AS null_count,
    count(DISTINCT contents[ordinal_position]) AS distinct_count,
    null_count = 0 AND distinct_count = distinct_rows AS is_candidate_key
FROM information_schema.columns LEFT JOIN (${raw_rows}) USING (table_name)
WHERE starts_with(table_name, 'raw_')
GROUP BY table_name, column_name
