-- uses: clean_subscribers
SELECT churn_flag, count(*) AS customer_count,
    (100 * count(*) / (SELECT count(*) FROM clean_subscribers))::DECIMAL(38, 9)::DECIMAL(18, 2) AS percentage
FROM clean_subscribers
GROUP BY churn_flag
