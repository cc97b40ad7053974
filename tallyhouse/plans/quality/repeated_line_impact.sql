-- uses: line_records
WITH versions AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, coalesce(sales_amount, 0) AS sales,
        is_latest OR coalesce(row_id, '') = '' AS is_current
    FROM line_records
)
SELECT month_start, count(*) AS reported_lines, count(*) FILTER (is_current) AS current_lines,
    sum(sales)::DECIMAL(18, 2) AS reported_revenue,
    sum(if(is_current, sales, 0))::DECIMAL(18, 2) AS current_revenue,
    sum(if(is_current, 0, sales))::DECIMAL(18, 2) AS overstated_revenue,
    (100 * overstated_revenue / nullif(current_revenue, 0))::DECIMAL(38, 9)::DECIMAL(18, 2) AS overstated_pct
FROM versions
GROUP BY month_start
