-- uses: clean_sales
WITH fits AS (
    SELECT product_name, count(*) AS line_count, count(DISTINCT discount_rate) > 1 AS has_line,
        regr_slope(profit_margin_pct, discount_rate) AS slope,
        regr_intercept(profit_margin_pct, discount_rate) AS intercept,
        if(count(DISTINCT profit_margin_pct) > 1, regr_r2(profit_margin_pct, discount_rate), NULL) AS r_squared
    FROM clean_sales
    WHERE product_name != '' AND sales_amount > 0 AND discount_rate IS NOT NULL AND profit_amount IS NOT NULL
    GROUP BY ALL
), snapped AS (
    SELECT product_name, line_count,
        if(has_line, if(abs(slope) <= 1e-9, 0, slope), NULL) AS slope,
        if(has_line, if(abs(intercept) <= 1e-9, 0, intercept), NULL) AS intercept,
        if(has_line, if(abs(r_squared) <= 1e-9, 0, r_squared), NULL) AS r_squared
    FROM fits
)
SELECT *, if(slope < 0, -intercept / slope, NULL) AS break_even_discount FROM snapped
