-- uses: refresh_silver_layer, refresh_gold_layer
SELECT 'raw_subscribers' AS table_name, count(*) AS row_count FROM raw_subscribers
UNION ALL SELECT 'raw_order_lines', count(*) FROM raw_order_lines
UNION ALL SELECT table_name, row_count FROM refresh_silver_layer
UNION ALL SELECT table_name, row_count FROM refresh_gold_layer
