-- uses: customer_years
SELECT year, sum(sales)::DECIMAL(18, 2) AS revenue, coalesce(sum(before), 0)::DECIMAL(18, 2) AS prior_year_revenue,
    sum(if(before IS NULL, 0, coalesce(sales, 0)))::DECIMAL(18, 2) AS retained_revenue,
    (100 * retained_revenue / nullif(prior_year_revenue, 0))::DECIMAL(38, 9)::DECIMAL(18, 2) AS nrr_pct,
    count(sales) AS active_customers, count(*) FILTER (is_new) AS new_customers
FROM customer_years
GROUP BY year
HAVING count(sales) > 0
