SELECT order_date, length(order_date)::INT AS date_length, count(*) AS row_count,
    try_strptime(regexp_extract(order_date, '^ *(\d\d?/\d\d?/\d{4}) *$', 1), '%m/%d/%Y') IS NOT NULL AS is_readable
FROM raw_order_lines
GROUP BY order_date
