-- uses: clean_sales
WITH levels AS (
    SELECT product_name, discount_rate, count(*) AS line_count, count(*) FILTER (profit_amount < 0) AS loss_lines,
        sum(sales_amount)::DECIMAL(18, 2) AS total_revenue, sum(profit_amount)::DECIMAL(18, 2) AS total_profit,
        avg(profit_margin_pct)::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_margin_pct
    FROM clean_sales
    WHERE product_name != '' AND discount_rate IS NOT NULL
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(total_profit)::DECIMAL(18, 2) FROM levels AS deeper
    WHERE deeper.product_name = levels.product_name AND deeper.discount_rate >= levels.discount_rate
) AS profit_at_or_above
FROM levels
