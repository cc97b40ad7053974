-- uses: clean_sales
WITH customers AS (
    SELECT customer_name, customer_id, segment, industry, count(DISTINCT order_id) AS total_orders,
        sum(sales_amount)::DECIMAL(18, 2) AS total_revenue,
        sum(profit_amount)::DECIMAL(18, 2) AS total_profit,
        avg(profit_margin_pct)::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_margin_pct,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM clean_sales
    GROUP BY ALL
)
SELECT *, date_diff('month', first_order_date, last_order_date)::INT AS customer_lifespan_months,
    (rank() OVER (ORDER BY total_revenue DESC NULLS LAST))::INT AS revenue_rank
FROM customers
ORDER BY revenue_rank, customer_name, customer_id, segment, industry
LIMIT 10
