-- uses: clean_sales
WITH years AS (
    SELECT order_year AS year,
        count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
        sum(sales_amount)::DECIMAL(18, 2) AS annual_revenue,
        sum(profit_amount)::DECIMAL(18, 2) AS annual_profit,
        avg(profit_margin_pct)::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_margin_pct,
        (annual_revenue / nullif(unique_customers, 0))::DECIMAL(38, 9)::DECIMAL(18, 2) AS revenue_per_customer
    FROM clean_sales
    WHERE order_date IS NOT NULL
    GROUP BY order_year
)
SELECT * EXCLUDE (previous),
    (100 * (annual_revenue - previous) / nullif(previous, 0))::DECIMAL(38, 9)::DECIMAL(18, 2) AS yoy_growth_pct
FROM (SELECT *, lag(annual_revenue) OVER (ORDER BY year) AS previous FROM years)
