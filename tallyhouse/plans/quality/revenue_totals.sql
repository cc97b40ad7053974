-- uses: clean_sales
SELECT count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
    sum(sales_amount)::DECIMAL(18, 2) AS total_revenue, sum(profit_amount)::DECIMAL(18, 2) AS total_profit,
    avg(profit_margin_pct)::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_profit_margin,
    (total_revenue / nullif(total_orders, 0))::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_order_value
FROM clean_sales
