-- uses: customer_lines
WITH days AS (
    SELECT customer_id, order_date, sum(sales) AS sales,
        order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap,
        max(order_date) OVER (PARTITION BY customer_id) AS last_order_date,
        max(order_date) OVER () AS today
    FROM customer_lines
    GROUP BY customer_id, order_date
)
SELECT customer_id, count(*) AS order_days, last_order_date, max(gap)::INT AS longest_gap_days,
    (today - last_order_date)::INT AS days_silent,
    (sum(sales) FILTER (order_date > last_order_date - 365))::DECIMAL(18, 2) AS final_year_revenue
FROM days
GROUP BY customer_id, last_order_date, today
HAVING days_silent > longest_gap_days
