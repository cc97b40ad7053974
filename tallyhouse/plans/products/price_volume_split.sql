-- uses: revenue_rows
WITH years AS (
    SELECT order_year AS year, product_key, try_cast(sum(quantity) AS BIGINT) AS seats,
        sum(sales_amount)::DECIMAL(18, 2) AS revenue
    FROM revenue_rows
    WHERE order_date IS NOT NULL AND product_name != '' AND sales_amount IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
), earlier AS (
    SELECT year + 1 AS year, product_key, seats AS prior_seats, revenue AS prior_revenue FROM years
), compared AS (
    -- In whole thousandths, as a number of seats can have more digits than a double.
    SELECT *, try_cast((seats * (1000 * prior_revenue::DECIMAL(38, 2))::HUGEINT
        // if(prior_seats > 0, prior_seats, NULL))::DECIMAL(34, 0) * 0.001 AS DECIMAL(18, 2)) AS at_prior_price
    FROM years LEFT JOIN earlier USING (year, product_key)
)
SELECT * EXCLUDE (at_prior_price), (at_prior_price - prior_revenue)::DECIMAL(18, 2) AS volume_effect,
    (revenue - at_prior_price)::DECIMAL(18, 2) AS price_effect
FROM compared
