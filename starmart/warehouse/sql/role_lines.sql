-- Each order line under each of its five roles.
SELECT
    *,
    unnest(['purchase', 'approved', 'carrier', 'delivered', 'estimated']) AS role,
    unnest([purchase, approved, carrier, delivered, estimated]) AS moment
FROM (${order_lines})
