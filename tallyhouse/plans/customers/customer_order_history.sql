-- uses: customer_lines
WITH orders AS (
    SELECT customer_id, order_id, min(order_date) AS order_date, count(*) AS line_count,
        sum(sales)::DECIMAL(18, 2) AS order_revenue, coalesce(sum(profit_amount), 0)::DECIMAL(18, 2) AS order_profit
    FROM customer_lines
    WHERE order_id != ''
    GROUP BY ALL
)
SELECT *, row_number() OVER in_time AS order_number,
    (order_date - lag(order_date) OVER in_time)::INT AS days_since_previous,
    (sum(order_revenue) OVER in_time)::DECIMAL(18, 2) AS revenue_to_date
FROM orders
WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_date, order_id)
