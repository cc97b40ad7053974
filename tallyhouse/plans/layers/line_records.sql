-- Clean order lines with their raw row and load time, and which of them is the latest version of its row id.
WITH readable AS (
    SELECT trim(COLUMNS(* EXCLUDE (loaded_at)), ' '), loaded_at, raw_order_lines AS raw,
        regexp_extract(COLUMNS('^(sales|quantity|discount|profit)$'),
            '^[\s\v]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v]*$', 1) AS "number_\1",
        row_number() OVER (PARTITION BY trim(row_id, ' ') ORDER BY loaded_at DESC,
            list_transform(to_json(raw_order_lines) ->> '$.*', lambda text: coalesce('+' || text, '')) DESC
        ) = 1 AS is_latest
    FROM raw_order_lines
), dated AS (
    SELECT * REPLACE (
        try_strptime(regexp_extract(order_date, '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y')::DATE AS order_date)
    FROM readable
)
SELECT
    row_id, order_id, order_date,
    year(order_date)::INT AS order_year,
    month(order_date)::INT AS order_month,
    strftime(order_date, '%b') AS order_month_name,
    quarter(order_date)::INT AS order_quarter,
    customer AS customer_name, customer_id, country, city, region, subregion, industry, segment, contact_name,
    product AS product_name,
    license AS license_type,
    if(suffix(upper(product), ' - GOLD'), 'Gold', 'Standard') AS product_tier,
    CASE
        WHEN contains(upper(product), 'MARKETING') THEN 'Marketing'
        WHEN contains(upper(product), 'STORAGE') OR contains(upper(product), 'DATABASE') THEN 'Infrastructure'
        WHEN contains(upper(product), 'ANALYTICS') THEN 'Analytics'
        WHEN contains(upper(product), 'FINANCE') THEN 'Finance'
        WHEN contains(upper(product), 'SUPPORT') THEN 'Support'
        WHEN contains(upper(product), 'CONNECTOR') THEN 'Integration'
        ELSE 'Other'
    END AS product_category,
    try_cast(number_sales AS DECIMAL(10, 2)) AS sales_amount,
    try_cast(try_cast(number_quantity AS DECIMAL(38, 0)) AS BIGINT) AS quantity,
    try_cast(number_discount AS DECIMAL(10, 4)) AS discount_rate,
    try_cast(number_profit AS DECIMAL(10, 2)) AS profit_amount,
    if(sales_amount > 0, 100 * profit_amount / sales_amount, 0)::DECIMAL(38, 9)::DECIMAL(18, 2) AS profit_margin_pct,
    CASE
        WHEN sales_amount = 0 THEN 'Free/Zero'
        WHEN sales_amount < 100 THEN 'Low'
        WHEN sales_amount < 1000 THEN 'Medium'
        ELSE 'High'
    END AS revenue_tier,
    if(sales_amount = 0, 'ZERO_SALES', if(profit_amount < -1000, 'HIGH_LOSS', 'NORMAL')) AS record_flag,
    raw, loaded_at, is_latest
FROM dated
