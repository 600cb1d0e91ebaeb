-- Each review under the selections that include it; an undated one is only in that of all years and months.
SELECT * FROM (
    SELECT
        unnest([0, 0, year(created), year(created)])::INT AS slice_year,
        unnest([0, month(created), 0, month(created)])::INT AS slice_month,
        review_score, created
    FROM (${order_reviews})
)
WHERE slice_year + slice_month IS NOT NULL
