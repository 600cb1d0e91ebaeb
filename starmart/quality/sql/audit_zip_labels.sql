WITH labels AS (
    SELECT geolocation_zip_code_prefix, geolocation_city AS city, geolocation_state AS state, count(*) AS points
    FROM raw_geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, max(city) OVER w AS greatest_city, max(state) OVER w AS greatest_state
    FROM labels WINDOW w AS (PARTITION BY geolocation_zip_code_prefix)
)
SELECT
    geolocation_zip_code_prefix,
    sum(points)::BIGINT AS point_count,
    count(*) AS label_count,
    first(city ORDER BY points DESC, city, state) AS usual_city,
    first(state ORDER BY points DESC, city, state) AS usual_state,
    max(points) AS usual_points,
    greatest_city, greatest_state,
    max(if(city = greatest_city AND state = greatest_state, points, 0)) AS greatest_points
FROM compared
GROUP BY ALL
HAVING label_count > 1
