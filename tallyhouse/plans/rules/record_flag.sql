-- uses: clean_sales
SELECT row_id, sales_amount, profit_amount, record_flag FROM clean_sales
