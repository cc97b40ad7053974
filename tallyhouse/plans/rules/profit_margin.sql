-- uses: clean_sales
SELECT row_id, sales_amount, profit_amount, profit_margin_pct FROM clean_sales
