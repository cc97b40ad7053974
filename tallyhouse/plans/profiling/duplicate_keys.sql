SELECT * FROM (SELECT customerid, count(*) AS appearance_count FROM raw_subscribers GROUP BY ALL)
WHERE appearance_count >= 2
