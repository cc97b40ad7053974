-- uses: clean_sales
SELECT sales_amount, revenue_tier, count(*) AS row_count FROM clean_sales GROUP BY ALL
