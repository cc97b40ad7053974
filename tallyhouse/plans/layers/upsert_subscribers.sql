-- uses: current_records
SELECT customer_id, contract_type, internet_service, payment_method, tenure_months, monthly_charges, total_charges,
    is_churned, customer_ltv, churn_risk_segment, update_id AS last_update_id,
    if(source = 'base', 'unchanged', if(has_base, 'updated', 'inserted')) AS origin
FROM current_records
