-- uses: clean_sales
WITH subregions AS (
    SELECT region, subregion, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
        sum(sales_amount)::DECIMAL(18, 2) AS total_revenue,
        sum(profit_amount)::DECIMAL(18, 2) AS total_profit,
        avg(profit_margin_pct)::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_margin_pct
    FROM clean_sales
    WHERE country || city || region IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (whole),
    (total_revenue / nullif(total_orders, 0))::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_order_value,
    (100 * total_revenue / nullif(whole, 0))::DECIMAL(38, 9)::DECIMAL(18, 2) AS revenue_share_pct
FROM (SELECT *, sum(total_revenue) OVER () AS whole FROM subregions)
