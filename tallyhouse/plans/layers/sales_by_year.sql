-- uses: clean_sales
SELECT order_year, count(*) AS row_count FROM clean_sales GROUP BY ALL
