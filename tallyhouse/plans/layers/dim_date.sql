-- uses: clean_sales
SELECT date_id, year(date_id)::INT AS year, quarter(date_id)::INT AS quarter, month(date_id)::INT AS month_number,
    strftime(date_id, '%b') AS month_name,
    (isodow(date_id) % 7 + 1)::INT AS day_of_week,
    strftime(date_id, '%a') AS day_name,
    if(isodow(date_id) > 5, 'Weekend', 'Weekday') AS day_type,
    'Q' || quarter(date_id) || '-' || year(date_id) AS quarter_label
FROM (SELECT DISTINCT order_date AS date_id FROM clean_sales)
