-- uses: customer_lines
-- Each customer's sales in a year and in the year before, null where they were not active.
WITH active AS (
    SELECT customer_id, order_year AS year, sum(sales) AS sales,
        order_year = min(order_year) OVER (PARTITION BY customer_id) AS is_new
    FROM customer_lines
    GROUP BY customer_id, order_year
)
SELECT * FROM active
FULL JOIN (SELECT customer_id, year + 1 AS year, sales AS before FROM active) USING (customer_id, year)
