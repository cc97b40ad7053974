-- uses: subscriber_records
SELECT customer_id, contract_type, payment_method, internet_service, tenure_segment, customer_value_segment,
    tenure_months, monthly_charges, total_charges, churn_risk_segment, lost_annual_revenue, customer_ltv, churn_flag,
    if(internet_service = 'Fiber optic', 100, 90) AS risk_score
FROM subscriber_records
WHERE source = 'extract' AND is_churned = 0 AND churn_risk_segment = 'High Risk'
ORDER BY risk_score DESC, monthly_charges DESC, 1, 2, 3, 4, 5, 6, 7, 9, 12, 13
LIMIT 20
