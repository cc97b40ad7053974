SELECT * FROM raw_order_lines ORDER BY loaded_at, COLUMNS(*) NULLS FIRST LIMIT 5
