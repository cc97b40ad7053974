-- uses: subscriber_records
SELECT customer_id, monthly_charges, tenure_months, total_charges, is_churned, customer_ltv
FROM subscriber_records
WHERE source = 'extract'
