SELECT totalcharges, count(*) AS row_count
FROM raw_subscribers
WHERE try_cast(regexp_extract(totalcharges, '^[\s\v]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v]*$', 1)
    AS DECIMAL(18, 0)) IS NULL
GROUP BY ALL
