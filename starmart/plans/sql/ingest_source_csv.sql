SELECT
    source_name, column_name,
    count(*) FILTER (loads) AS loaded_records,
    count(*) FILTER (NOT loads) AS quarantined_records,
    count(*) FILTER (loads AND content IS NULL) AS null_values,
    count(DISTINCT content) FILTER (loads) AS distinct_values
FROM (SELECT source_name, loads, unnest(names) AS column_name, unnest(contents) AS content FROM (${landed_records}))
GROUP BY ALL
