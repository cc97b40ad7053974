SELECT column_name, raw_value, count(*) AS row_count
FROM raw_subscribers UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (contract, internetservice, churn))
GROUP BY ALL
