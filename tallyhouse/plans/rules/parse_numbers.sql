-- uses: line_records
SELECT raw.quantity AS raw_quantity, raw.discount AS raw_discount, quantity, discount_rate, count(*) AS row_count
FROM line_records
GROUP BY ALL
