-- uses: customer_lines
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month FROM customer_lines GROUP BY ALL
    )
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    (100 * active_customers / cohort_size)::DECIMAL(38, 9)::DECIMAL(18, 2) AS retention_pct,
    sum(sales)::DECIMAL(18, 2) AS revenue
FROM customer_lines JOIN cohorts USING (customer_id)
GROUP BY 1, 2, 3
