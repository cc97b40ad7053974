-- uses: revenue_rows
WITH checks AS (
    SELECT coalesce(sales_amount, 0) AS sales, unnest(['date', 'product', 'geography', 'all']) AS requirement,
        unnest([date_id::TEXT, product_key, geography_key, date_id || product_key || geography_key]) IS NOT NULL AS met
    FROM revenue_rows
)
SELECT requirement, count(*) FILTER (met) AS covered_lines, sum(if(met, sales, 0))::DECIMAL(18, 2) AS covered_revenue,
    count(*) FILTER (NOT met) AS dropped_lines, sum(if(NOT met, sales, 0))::DECIMAL(18, 2) AS dropped_revenue
FROM (SELECT unnest(['date', 'product', 'geography', 'all']) AS requirement) LEFT JOIN checks USING (requirement)
GROUP BY requirement
