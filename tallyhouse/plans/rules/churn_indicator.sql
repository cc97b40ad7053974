-- uses: subscriber_records
SELECT raw.churn AS raw_churn, churn_flag, is_churned, count(*) AS row_count
FROM subscriber_records
WHERE source = 'extract'
GROUP BY ALL
