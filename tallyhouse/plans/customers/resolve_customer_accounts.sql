-- uses: clean_sales
WITH RECURSIVE customers AS (
    SELECT customer_id, coalesce(sum(sales_amount), 0)::DECIMAL(18, 2) AS customer_revenue
    FROM clean_sales
    WHERE customer_id != ''
    GROUP BY ALL
), aliases AS (
    SELECT DISTINCT customer_id, upper(customer_name) AS name FROM clean_sales WHERE customer_id != '' AND name != ''
), reached (customer_id, other) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT reached.customer_id, far.customer_id
    FROM reached JOIN aliases AS near ON near.customer_id = reached.other JOIN aliases AS far USING (name)
)
SELECT customer_id, account_id, count(*) OVER account AS account_size, customer_revenue,
    (sum(customer_revenue) OVER account)::DECIMAL(18, 2) AS account_revenue
FROM customers JOIN (SELECT customer_id, min(other) AS account_id FROM reached GROUP BY ALL) USING (customer_id)
WINDOW account AS (PARTITION BY account_id)
