-- uses: line_records
SELECT row_id, order_id, loaded_at, concat_ws(',',
    if(order_id != '', NULL, 'missing_order'),
    if(customer_id != '', NULL, 'missing_customer'),
    if(product_name != '', NULL, 'missing_product'),
    if(country != '' AND city != '' AND region != '', NULL, 'missing_place'),
    if(order_date IS NULL, 'bad_date', NULL),
    if(sales_amount IS NULL, 'bad_sales', NULL),
    if(quantity IS NULL, 'bad_quantity', NULL),
    if(discount_rate IS NULL, 'bad_discount', NULL),
    if(profit_amount IS NULL, 'bad_profit', NULL)) AS reasons
FROM line_records
WHERE reasons != ''
