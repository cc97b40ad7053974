-- uses: clean_sales
WITH leaks AS (
    SELECT region, subregion, customer_id, product_name, count(*) AS line_count,
        coalesce(sum(sales_amount), 0)::DECIMAL(18, 2) AS total_revenue,
        sum(profit_amount)::DECIMAL(18, 2) AS total_profit
    FROM clean_sales
    WHERE region != '' AND subregion != '' AND customer_id != '' AND product_name != ''
    GROUP BY ALL
    HAVING total_profit < 0
)
SELECT region, subregion,
    (row_number() OVER (place ORDER BY total_profit, customer_id, product_name))::INT AS leak_rank,
    * EXCLUDE (region, subregion),
    (100 * total_profit / sum(total_profit) OVER place)::DECIMAL(38, 9)::DECIMAL(18, 2) AS loss_share_pct
FROM leaks
WINDOW place AS (PARTITION BY region, subregion)
QUALIFY leak_rank <= 10
