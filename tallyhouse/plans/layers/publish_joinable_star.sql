-- uses: revenue_rows, dim_date, subscriber_records
WITH products AS (
    SELECT product_key, product_name FROM revenue_rows GROUP BY product_key, product_name
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY count(*) DESC, product_name) = 1
), places AS (
    SELECT replace(upper('GEO-' || country || '-' || city), ' ', '_') AS place_key, subregion
    FROM revenue_rows GROUP BY country, region, subregion, city
    QUALIFY row_number() OVER (PARTITION BY place_key
        ORDER BY count(*) DESC, country, region NULLS FIRST, subregion NULLS FIRST, city) = 1
), defined (dimension, key, label) AS (
    SELECT 'dim_product', * FROM products
    UNION ALL SELECT 'dim_geography', * FROM places
    UNION ALL SELECT 'dim_date', date_id::TEXT, quarter_label FROM dim_date
    UNION ALL SELECT 'dim_customer', customer_id, contract_type FROM subscriber_records WHERE source = 'base'
), used (dimension, key, amount) AS (
    SELECT 'dim_product', product_key, sales_amount FROM revenue_rows
    UNION ALL SELECT 'dim_geography', geography_key, sales_amount FROM revenue_rows
    UNION ALL SELECT 'dim_date', date_id::TEXT, sales_amount FROM revenue_rows
    UNION ALL SELECT 'dim_customer', customer_id, monthly_charges FROM subscriber_records WHERE source = 'extract'
), entries AS (
    SELECT dimension, label, true AS is_key, 0 AS amount FROM defined WHERE key IS NOT NULL
    UNION ALL SELECT dimension, label, false, amount FROM used LEFT JOIN defined USING (dimension, key)
)
SELECT dimension, label, count(*) FILTER (is_key) AS key_count, count(*) FILTER (NOT is_key) AS fact_rows,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount_total
FROM entries
GROUP BY dimension, label
