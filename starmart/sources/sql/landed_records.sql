-- The landed records of the nine sources without headers, their values as canonical text, and whether they load.
WITH layouts AS (
    SELECT
        table_name AS source_name,
        list(column_name ORDER BY ordinal_position) AS names,
        list(data_type ORDER BY ordinal_position) AS kinds
    FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_')
    GROUP BY table_name
), records AS (
    SELECT * FROM (${landed_fields}) JOIN layouts USING (source_name) WHERE fields IS DISTINCT FROM names
), cells AS (
    SELECT *, fields[place] AS field, kinds[place] AS kind
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM records)
), typed AS (
    SELECT *, CASE
        WHEN kind = 'VARCHAR' THEN field
        WHEN kind = 'SMALLINT' AND regexp_full_match(field, '-?\d+') THEN try_cast(field AS SMALLINT)::VARCHAR
        WHEN kind = 'INTEGER' AND regexp_full_match(field, '-?\d+') THEN try_cast(field AS INTEGER)::VARCHAR
        WHEN kind = 'BIGINT' AND regexp_full_match(field, '-?\d+') THEN try_cast(field AS BIGINT)::VARCHAR
        WHEN kind = 'DOUBLE' AND regexp_full_match(field, '-?\d+(\.\d+)?') AND isfinite(try_cast(field AS DOUBLE))
            THEN coalesce(nullif(try_cast(field AS DOUBLE), 0), 0)::VARCHAR
        WHEN kind = 'DECIMAL(18,2)' AND regexp_full_match(field, '-?\d+(\.\d\d?)?')
            THEN try_cast(field AS DECIMAL(18, 2))::VARCHAR
        WHEN kind = 'TIMESTAMP' AND length(field) = 19 AND try_cast(field AS TIMESTAMP)::VARCHAR = field THEN field
    END AS content
    FROM cells
)
SELECT
    source_name, file_name, record_id, names,
    list(content ORDER BY place) AS contents,
    coalesce(len(fields) = len(names), false) AND count(content) = count(field) AS loads
FROM typed
GROUP BY source_name, file_name, record_id, names, fields
