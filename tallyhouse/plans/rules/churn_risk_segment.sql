-- uses: subscriber_records
SELECT customer_id, contract_type, tenure_months, monthly_charges, churn_risk_segment
FROM subscriber_records
WHERE source = 'extract'
