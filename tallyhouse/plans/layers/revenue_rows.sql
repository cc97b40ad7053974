-- uses: line_records, dim_product, dim_geography
-- The revenue fact without its row key, whose values are open, and with each key looked up in its dimension.
SELECT line.*, product_key, geography_key, order_date AS date_id
FROM line_records AS line
LEFT JOIN dim_product USING (product_name)
LEFT JOIN (SELECT DISTINCT * EXCLUDE (subregion) FROM dim_geography) USING (country, city, region)
