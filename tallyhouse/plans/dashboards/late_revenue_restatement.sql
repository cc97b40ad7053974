-- uses: line_records
WITH loads AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
        date_trunc('month', make_timestamp(epoch_us(loaded_at)))::DATE AS load_month,
        count(*) AS line_count, coalesce(sum(sales_amount), 0)::DECIMAL(18, 2) AS added_revenue
    FROM line_records
    WHERE order_date IS NOT NULL
    GROUP BY 1, 2
), running AS (
    SELECT *,
        (sum(added_revenue) OVER (PARTITION BY order_month ORDER BY load_month))::DECIMAL(18, 2) AS reported_revenue,
        sum(added_revenue) OVER (PARTITION BY order_month) AS whole
    FROM loads
)
SELECT * EXCLUDE (whole), (100 * reported_revenue / nullif(whole, 0))::DECIMAL(38, 9)::DECIMAL(18, 2) AS pct_of_final
FROM running
