-- uses: subscriber_records
SELECT raw.tenuremonths AS raw_tenuremonths, tenure_months, tenure_segment, count(*) AS row_count
FROM subscriber_records
WHERE source = 'extract'
GROUP BY ALL
