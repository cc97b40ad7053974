-- uses: clean_sales
WITH customers AS (
    SELECT customer_id, coalesce(sum(sales_amount), 0)::DECIMAL(18, 2) AS total_revenue
    FROM clean_sales
    WHERE customer_id != ''
    GROUP BY ALL
), everything AS (SELECT nullif(sum(total_revenue), 0) FROM customers)
SELECT *, row_number() OVER downwards AS revenue_position,
    (sum(total_revenue) OVER downwards)::DECIMAL(18, 2) AS cumulative_revenue,
    (100 * cumulative_revenue / (FROM everything))::DECIMAL(38, 9)::DECIMAL(18, 2) AS cumulative_share_pct
FROM customers
WINDOW downwards AS (ORDER BY total_revenue DESC, customer_id)
