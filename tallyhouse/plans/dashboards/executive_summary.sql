-- uses: clean_sales, clean_subscribers
SELECT sum(sales_amount)::DECIMAL(18, 2) AS total_revenue, sum(profit_amount)::DECIMAL(18, 2) AS total_profit,
    avg(profit_margin_pct)::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_margin_pct,
    (100 * total_profit / nullif(total_revenue, 0))::DECIMAL(38, 9)::DECIMAL(18, 2) AS weighted_margin_pct,
    (SELECT avg(100 * is_churned)::DECIMAL(38, 9)::DECIMAL(18, 2) FROM clean_subscribers) AS churn_rate_pct
FROM clean_sales
