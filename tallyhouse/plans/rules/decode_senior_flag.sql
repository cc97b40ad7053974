-- uses: subscriber_records
SELECT raw.seniorcitizen AS raw_seniorcitizen, is_senior_citizen, count(*) AS row_count
FROM subscriber_records
WHERE source = 'extract'
GROUP BY ALL
