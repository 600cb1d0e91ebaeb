-- The mean coordinates of each zip that has GPS points.
SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM raw_geolocation
WHERE zip IS NOT NULL
GROUP BY zip
