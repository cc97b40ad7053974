SELECT if(trim(customerid, ' ') != '', 'VALID', 'INVALID') AS record_quality, count(*) AS row_count
FROM raw_subscribers
GROUP BY ALL
