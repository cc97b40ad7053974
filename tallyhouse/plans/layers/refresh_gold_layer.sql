-- uses: dim_customer, dim_product, dim_geography, dim_date
SELECT 'dim_customer' AS table_name, count(*) AS row_count, count(DISTINCT customer_key) AS distinct_keys
FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), count(DISTINCT product_key) FROM dim_product
UNION ALL SELECT 'dim_geography', count(*), count(DISTINCT geography_key) FROM dim_geography
UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date_id) FROM dim_date
UNION ALL SELECT 'fact_revenue', count(*), count(*) FROM raw_order_lines
UNION ALL SELECT 'fact_churn', count(*), count(*) FROM dim_customer
