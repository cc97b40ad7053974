-- uses: clean_sales
SELECT product_category, product_name, product_tier, count(*) AS total_transactions,
    sum(sales_amount)::DECIMAL(18, 2) AS total_revenue,
    sum(profit_amount)::DECIMAL(18, 2) AS total_profit,
    avg(profit_margin_pct)::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_margin_pct,
    avg(sales_amount)::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_deal_size,
    avg(100 * discount_rate)::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_discount_pct,
    (rank() OVER (PARTITION BY product_category ORDER BY total_revenue DESC NULLS LAST))::INT
        AS revenue_rank_in_category,
    CASE
        WHEN sum(profit_margin_pct) < 0 THEN 'Unprofitable'
        WHEN sum(profit_margin_pct) < 10 * count(profit_margin_pct) THEN 'Low Margin'
        WHEN sum(profit_margin_pct) < 25 * count(profit_margin_pct) THEN 'Healthy'
        ELSE 'High Margin'
    END AS profitability_flag
FROM clean_sales
WHERE product_name IS NOT NULL
GROUP BY product_category, product_name, product_tier
