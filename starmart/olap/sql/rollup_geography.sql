WITH parties AS (
    SELECT
        unnest(['customer', 'seller']) AS side,
        unnest([customer_id, seller_id]) AS member,
        coalesce(unnest([customer_state, seller_state]), 'unknown') AS state,
        coalesce(unnest([customer_city, seller_city]), 'unknown') AS city,
        amount
    FROM (${order_lines})
), cells AS (
    SELECT
        side,
        CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS geo_level,
        coalesce(state, 'ALL') AS state_name,
        coalesce(city, 'ALL') AS city_name,
        count(*) AS line_count,
        count(DISTINCT member) AS member_count,
        sum(amount)::DECIMAL(28, 2) AS revenue
    FROM parties
    GROUP BY side, ROLLUP (state, city)
)
SELECT
    *, if(geo_level = 'total', NULL, 100 * revenue / nullif(sum(revenue) OVER siblings, 0))::DOUBLE AS percent_of_parent
FROM cells
WINDOW siblings AS (PARTITION BY side, geo_level, if(geo_level = 'city', state_name, NULL))
