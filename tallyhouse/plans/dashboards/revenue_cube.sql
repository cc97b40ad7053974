-- uses: clean_sales
SELECT grouping(order_year, region, product_category, segment)::INT AS rolled_up,
    order_year, region, product_category, segment,
    count(*) AS line_count, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
    sum(sales_amount)::DECIMAL(18, 2) AS total_revenue, sum(profit_amount)::DECIMAL(18, 2) AS total_profit,
    avg(profit_margin_pct)::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_margin_pct
FROM clean_sales
GROUP BY CUBE (order_year, region, product_category, segment)
HAVING count(*) > 0
