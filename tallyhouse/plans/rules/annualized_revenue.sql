-- uses: subscriber_records
SELECT monthly_charges, is_churned, annual_revenue, lost_annual_revenue, count(*) AS row_count
FROM subscriber_records
WHERE source = 'extract'
GROUP BY ALL
