-- uses: top_customers, revenue_by_region
WITH leader AS (SELECT * FROM top_customers ORDER BY revenue_rank, customer_name, customer_id LIMIT 1)
SELECT (SELECT customer_name FROM leader) AS top_customer_name,
    (SELECT customer_id FROM leader) AS top_customer_id,
    (SELECT total_revenue FROM leader) AS top_customer_revenue,
    (sum(sales_amount) / nullif(count(DISTINCT customer_id), 0))::DECIMAL(38, 9)::DECIMAL(18, 2)
        AS revenue_per_customer,
    sum(profit_amount)::DECIMAL(18, 2) AS total_profit,
    (SELECT count(*) FROM revenue_by_region AS place WHERE place.total_profit < 0) AS loss_subregions
FROM clean_sales
