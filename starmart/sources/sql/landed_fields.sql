-- The fields of each non-blank landed record; null where its quoting is broken.
SELECT
    source_name, file_name, record_id,
    CASE WHEN regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN [
        nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)
    ] END AS fields
FROM landing_records
WHERE NOT regexp_full_match(record_text, '[[:space:]]*')
