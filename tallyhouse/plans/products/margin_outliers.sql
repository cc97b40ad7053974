-- uses: clean_sales
WITH priced AS (
    SELECT row_id, order_id, product_name, sales_amount, profit_margin_pct
    FROM clean_sales
    WHERE product_name != '' AND sales_amount > 0 AND profit_amount IS NOT NULL
), quartiles AS (
    SELECT product_name,
        list(profit_margin_pct ORDER BY profit_margin_pct)[(count(*) + 3) // 4] AS lower_quartile,
        list(profit_margin_pct ORDER BY profit_margin_pct)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM priced
    GROUP BY product_name
)
SELECT *, CASE
    WHEN lower_quartile - profit_margin_pct > 3 * (upper_quartile - lower_quartile) THEN 'low'
    WHEN profit_margin_pct - upper_quartile > 3 * (upper_quartile - lower_quartile) THEN 'high'
END AS side
FROM priced JOIN quartiles USING (product_name)
WHERE side IS NOT NULL
