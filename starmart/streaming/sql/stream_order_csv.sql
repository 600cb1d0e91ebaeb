SELECT
    file_name,
    count(*) FILTER (loads) AS loaded_records,
    count(*) FILTER (NOT loads) AS quarantined_records,
    min(contents[4]::TIMESTAMP) FILTER (loads) AS first_purchase,
    max(contents[4]::TIMESTAMP) FILTER (loads) AS last_purchase
FROM (${landed_records})
WHERE source_name = 'raw_orders'
GROUP BY file_name
