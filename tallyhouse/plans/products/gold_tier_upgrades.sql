-- uses: customer_lines
WITH buyers AS (
    SELECT regexp_replace(upper(product_name), ' - GOLD$', '') AS product_family, customer_id,
        min(order_date) FILTER (product_tier = 'Standard') AS standard,
        min(order_date) FILTER (product_tier = 'Gold') AS gold,
        gold IS NOT NULL AND coalesce(standard >= gold, true) AS gold_first
    FROM customer_lines
    WHERE product_name != ''
    GROUP BY 1, 2
)
SELECT product_family, count(*) FILTER (gold_first) AS gold_first_customers,
    count(*) FILTER (NOT gold_first) AS standard_first_customers,
    count(gold) FILTER (NOT gold_first) AS upgraded_customers,
    (100 * upgraded_customers / nullif(standard_first_customers, 0))::DECIMAL(38, 9)::DECIMAL(18, 2)
        AS upgrade_rate_pct,
    (avg(gold - standard) FILTER (NOT gold_first))::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_days_to_upgrade
FROM buyers
GROUP BY product_family
HAVING count(gold) > 0
