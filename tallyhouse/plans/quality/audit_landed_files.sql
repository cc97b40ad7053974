-- uses: landed_records
WITH files AS (
    SELECT file_name, feed, if(feed = 'orders', 19, 21) AS expected,
        nullif(first(file_name) OVER (PARTITION BY feed, file_text ORDER BY landed_at, file_name), file_name) AS copy_of
    FROM landed_files
    WHERE feed IN ('orders', 'subscribers')
)
SELECT file_name, feed, count(fields) AS record_count, count(*) FILTER (len(fields) < expected) AS short_records,
    count(*) FILTER (len(fields) > expected) AS long_records, copy_of
FROM files LEFT JOIN landed_records USING (file_name, feed)
GROUP BY ALL
