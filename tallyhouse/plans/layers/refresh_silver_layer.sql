-- uses: clean_subscribers, clean_sales
SELECT table_name, raw_rows, row_count, raw_rows - row_count AS dropped_rows, flagged_rows, amount_total
FROM (
    SELECT 'clean_subscribers', (SELECT count(*) FROM raw_subscribers), count(*),
        count(*) FILTER (is_churned = 1), sum(monthly_charges)::DECIMAL(18, 2)
    FROM clean_subscribers
    UNION ALL
    SELECT 'clean_sales', (SELECT count(*) FROM raw_order_lines), count(*),
        count(*) FILTER (record_flag != 'NORMAL'), sum(sales_amount)::DECIMAL(18, 2)
    FROM clean_sales
) AS measured (table_name, raw_rows, row_count, flagged_rows, amount_total)
