-- uses: clean_sales
WITH RECURSIVE items AS (
    SELECT DISTINCT order_id, product_name FROM clean_sales WHERE order_id != '' AND product_name != ''
), orders AS (
    SELECT count(DISTINCT order_id) FROM items
), supports AS (
    SELECT product_name, count(*) / (FROM orders) AS own FROM items GROUP BY product_name
), grown (order_id, products, by_chance, order_count) AS (
    SELECT order_id, [product_name], own, 0::BIGINT FROM items JOIN supports USING (product_name)
    UNION ALL
    SELECT order_id, list_append(products, product_name), by_chance * own,
        count(*) OVER (PARTITION BY products, product_name) AS together
    FROM grown JOIN items USING (order_id) JOIN supports USING (product_name)
    WHERE product_name > products[-1]
    QUALIFY together >= 5 AND 200 * together >= (FROM orders)
)
SELECT DISTINCT products, len(products)::INT AS bundle_size, order_count, order_count / (FROM orders) AS support,
    order_count / (FROM orders) / by_chance AS lift
FROM grown
WHERE len(products) > 1
