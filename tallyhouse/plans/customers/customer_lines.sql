-- uses: clean_sales
-- The dated lines of known customers, with 0 for a missing amount.
SELECT *, coalesce(sales_amount, 0) AS sales FROM clean_sales WHERE order_date IS NOT NULL AND customer_id != ''
