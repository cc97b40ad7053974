WITH numbers AS (
    SELECT try_cast(regexp_extract(COLUMNS('^(sales|profit)$'),
        '^[\s\v]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v]*$', 1) AS DECIMAL(18, 0))::BIGINT AS "\1"
    FROM raw_order_lines
)
SELECT min(sales) AS min_sales, max(sales) AS max_sales, avg(sales) AS avg_sales,
    min(profit) AS min_profit, max(profit) AS max_profit, avg(profit) AS avg_profit
FROM numbers
