-- uses: product_profitability
SELECT
    first(product_name ORDER BY total_revenue DESC, product_name) FILTER (total_revenue IS NOT NULL) AS top_product,
    max(total_revenue) AS top_product_revenue,
    first(product_name ORDER BY avg_margin_pct DESC, product_name)
        FILTER (avg_margin_pct IS NOT NULL) AS best_margin_product,
    max(avg_margin_pct) AS best_margin_pct,
    count(*) FILTER (profitability_flag = 'Unprofitable') AS unprofitable_products,
    (SELECT avg(100 * discount_rate)::DECIMAL(38, 9)::DECIMAL(18, 2) FROM clean_sales) AS avg_discount_pct
FROM product_profitability
