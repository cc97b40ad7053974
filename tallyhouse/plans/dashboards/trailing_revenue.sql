-- uses: clean_sales
WITH lines AS (
    SELECT region, order_date, nullif(customer_id, '') AS customer_id, coalesce(sales_amount, 0) AS sales
    FROM clean_sales
    WHERE order_date IS NOT NULL AND region != ''
), days AS (SELECT DISTINCT region, order_date FROM lines)
SELECT day.region, day.order_date,
    (sum(sales) FILTER (line.order_date = day.order_date))::DECIMAL(18, 2) AS day_revenue,
    (sum(sales) FILTER (line.order_date > day.order_date - 30))::DECIMAL(18, 2) AS revenue_30d,
    (sum(sales) FILTER (line.order_date > day.order_date - 365))::DECIMAL(18, 2) AS revenue_365d,
    (sum(sales) FILTER (year(line.order_date) = year(day.order_date)))::DECIMAL(18, 2) AS revenue_ytd,
    count(DISTINCT customer_id) FILTER (line.order_date > day.order_date - 30) AS customers_30d
FROM days AS day
JOIN lines AS line ON line.region = day.region AND line.order_date BETWEEN day.order_date - 365 AND day.order_date
GROUP BY ALL
