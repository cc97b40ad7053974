-- uses: line_records
SELECT row_id, order_id, order_date, customer_id, product_name, sales_amount, profit_amount, profit_margin_pct,
    record_flag, loaded_at
FROM line_records
WHERE is_latest AND row_id != ''
