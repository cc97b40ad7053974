-- uses: clean_sales
WITH months AS (
    SELECT order_year AS year, order_month AS month_number, order_month_name AS month_name,
        'Q' || order_quarter || '-' || order_year AS quarter_label,
        count(DISTINCT order_id) AS total_orders,
        sum(sales_amount)::DECIMAL(18, 2) AS monthly_revenue,
        sum(profit_amount)::DECIMAL(18, 2) AS monthly_profit,
        avg(profit_margin_pct)::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_margin_pct
    FROM clean_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (previous),
    (100 * (monthly_revenue - previous) / nullif(previous, 0))::DECIMAL(38, 9)::DECIMAL(18, 2) AS mom_growth_pct
FROM (SELECT *, lag(monthly_revenue) OVER (ORDER BY year, month_number) AS previous FROM months)
