-- uses: clean_sales
WITH members AS (
    SELECT unnest(['industry', 'product_category', 'region']) AS dimension,
        unnest([industry, product_category, region]) AS member, sales_amount, profit_amount
    FROM clean_sales
), everything AS (SELECT nullif(sum(sales_amount), 0) FROM clean_sales)
SELECT dimension, member, count(*) AS line_count,
    sum(sales_amount)::DECIMAL(18, 2) AS total_revenue, sum(profit_amount)::DECIMAL(18, 2) AS total_profit,
    (100 * total_revenue / (FROM everything))::DECIMAL(38, 9)::DECIMAL(18, 2) AS revenue_share_pct
FROM members
GROUP BY dimension, member
