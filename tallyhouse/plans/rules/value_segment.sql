-- uses: subscriber_records
SELECT raw.monthlycharges AS raw_monthlycharges, monthly_charges, customer_value_segment, count(*) AS row_count
FROM subscriber_records
WHERE source = 'extract'
GROUP BY ALL
