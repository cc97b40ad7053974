-- uses: line_records
SELECT raw.order_date AS raw_order_date, order_date, order_year, order_month, order_month_name, order_quarter,
    count(*) AS row_count
FROM line_records
GROUP BY ALL
