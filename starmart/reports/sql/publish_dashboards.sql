SELECT 'orders_cube' AS table_name, count(*) AS row_count FROM (${build_orders_cube})
UNION ALL SELECT 'reviews_cube', count(*) FROM (${build_reviews_cube})
UNION ALL SELECT 'sales_overview', count(*) FROM (${sales_overview_page})
UNION ALL SELECT 'customer_analysis', count(*) FROM (${customer_analysis_page})
UNION ALL SELECT 'delivery_performance', count(*) FROM (${delivery_performance_page})
UNION ALL SELECT 'seller_performance', count(*) FROM (${seller_performance_page})
UNION ALL SELECT 'review_satisfaction', count(*) FROM (${review_satisfaction_page})
