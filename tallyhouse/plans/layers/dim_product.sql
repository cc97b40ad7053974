-- uses: clean_sales
SELECT DISTINCT 'PROD-' || replace(upper(product_name), ' ', '_') AS product_key,
    product_name, product_tier, product_category
FROM clean_sales
