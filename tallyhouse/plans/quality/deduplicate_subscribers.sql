SELECT *, count(*) OVER same_id AS appearance_count
FROM raw_subscribers
WHERE trim(customerid, ' ') != ''
WINDOW same_id AS (PARTITION BY customerid)
QUALIFY row_number() OVER (same_id ORDER BY loaded_at DESC,
    list_transform(to_json(raw_subscribers) ->> '$.*', lambda text: coalesce('+' || text, '')) DESC) = 1
