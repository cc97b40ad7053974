SELECT *, if(trim(row_id, ' ') != '', count(*) OVER same_line, 1) AS appearance_count
FROM raw_order_lines
WINDOW same_line AS (PARTITION BY trim(row_id, ' '))
QUALIFY appearance_count = 1 OR row_number() OVER (same_line ORDER BY loaded_at DESC,
    list_transform(to_json(raw_order_lines) ->> '$.*', lambda text: coalesce('+' || text, '')) DESC) = 1
