-- uses: clean_sales
SELECT product_tier, product_category, count(*) AS transaction_count, sum(sales_amount)::DECIMAL(18, 2) AS total_sales
FROM clean_sales
GROUP BY ALL
