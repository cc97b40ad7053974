SELECT 'raw_subscribers' AS table_name,
    unnest(['customerid', 'monthlycharges', 'totalcharges', 'churn', 'tenuremonths']) AS column_name,
    count(*) AS total_rows,
    count(*) - unnest(
        [count(customerid), count(monthlycharges), count(totalcharges), count(churn), count(tenuremonths)]
    ) AS null_count
FROM raw_subscribers
UNION ALL
SELECT 'raw_order_lines', unnest(['order_id', 'sales', 'profit']), count(*),
    count(*) - unnest([count(order_id), count(sales), count(profit)])
FROM raw_order_lines
