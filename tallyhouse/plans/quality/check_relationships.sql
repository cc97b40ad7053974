-- uses: revenue_rows, dim_date, dim_customer
WITH used (dimension, key) AS (
    SELECT 'dim_product', product_key FROM revenue_rows
    UNION ALL SELECT 'dim_geography', geography_key FROM revenue_rows
    UNION ALL SELECT 'dim_date', date_id::TEXT FROM revenue_rows
    UNION ALL SELECT 'dim_customer', 'CUST-' || customer_id FROM clean_subscribers
), listed (dimension, key) AS (
    SELECT 'dim_product', product_key FROM dim_product
    UNION ALL SELECT 'dim_geography', geography_key FROM dim_geography
    UNION ALL SELECT 'dim_date', date_id::TEXT FROM dim_date
    UNION ALL SELECT 'dim_customer', customer_key FROM dim_customer
), defined AS (
    SELECT dimension, key, count(*) AS times FROM listed WHERE key IS NOT NULL GROUP BY ALL
), links (dimension, fact_table) AS (
    VALUES ('dim_product', 'fact_revenue'), ('dim_geography', 'fact_revenue'), ('dim_date', 'fact_revenue'),
        ('dim_customer', 'fact_churn')
), findings AS (
    SELECT links.dimension, fact_table, count(used.dimension) AS fact_rows,
        fact_rows - count(used.key) AS null_key_rows,
        count(used.key) FILTER (times IS NULL) AS orphan_rows,
        (SELECT count(*) FROM defined WHERE defined.dimension = links.dimension AND times > 1) AS duplicated_keys,
        count(*) FILTER (times > 1) AS ambiguous_rows
    FROM links
    LEFT JOIN used ON used.dimension = links.dimension
    LEFT JOIN defined ON defined.dimension = used.dimension AND defined.key = used.key
    GROUP BY links.dimension, fact_table
)
SELECT *, orphan_rows + duplicated_keys = 0 AS passed FROM findings
