-- uses: clean_sales
SELECT record_flag, count(*) AS row_count FROM clean_sales GROUP BY ALL
