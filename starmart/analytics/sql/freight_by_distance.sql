WITH directions AS (
    SELECT
        zip, [cos(radians(lat)) * cos(radians(lng)), cos(radians(lat)) * sin(radians(lng)), sin(radians(lat))] AS unit
    FROM (${zip_positions})
    WHERE isfinite(lat) AND isfinite(lng)
), measured AS (
    SELECT l.*, 2 * 6371 * asin(list_distance(s.unit, c.unit) / 2) AS km
    FROM (${order_lines}) l
    LEFT JOIN directions s ON s.zip = seller_zip_code_prefix
    LEFT JOIN directions c ON c.zip = customer_zip_code_prefix
)
SELECT
    coalesce(floor(km / 250) * 250, -1)::INT AS band_km,
    count(*) AS line_count,
    avg(km) AS avg_km,
    avg(freight_value)::DOUBLE AS avg_freight,
    avg(recorded_delivery::DATE - purchase::DATE) AS avg_delivery_days
FROM measured
GROUP BY 1
