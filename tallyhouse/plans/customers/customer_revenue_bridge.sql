-- uses: customer_years
SELECT year, coalesce(sum(before), 0)::DECIMAL(18, 2) AS opening_revenue,
    sum(if(is_new, sales, 0))::DECIMAL(18, 2) AS new_revenue,
    sum(if(NOT is_new AND before IS NULL, sales, 0))::DECIMAL(18, 2) AS returning_revenue,
    sum(if(sales > before, sales - before, 0))::DECIMAL(18, 2) AS expansion,
    sum(if(sales < before, before - sales, 0))::DECIMAL(18, 2) AS contraction,
    sum(if(sales IS NULL, before, 0))::DECIMAL(18, 2) AS lost_revenue,
    sum(sales)::DECIMAL(18, 2) AS closing_revenue
FROM customer_years
GROUP BY year
HAVING count(sales) > 0
