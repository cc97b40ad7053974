-- uses: clean_subscribers
-- Clean subscribers with the risk score and its parts.
SELECT *,
    if(contract_type = 'Month-to-month', 40, 0) AS contract_points,
    if(tenure_months <= 12, 30, if(tenure_months <= 24, 15, 0)) AS tenure_points,
    if(monthly_charges > 65, 20, if(monthly_charges > 35, 10, 0)) AS charge_points,
    if(internet_service = 'Fiber optic', 10, 0) AS internet_points,
    contract_points + tenure_points + charge_points + internet_points AS risk_score
FROM clean_subscribers
