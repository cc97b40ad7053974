-- uses: clean_sales
SELECT product_name, product_category, count(*) AS row_count FROM clean_sales GROUP BY ALL
