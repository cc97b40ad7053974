-- uses: scored_subscribers
SELECT customer_id, is_churned, contract_points, tenure_points, charge_points, internet_points, risk_score
FROM scored_subscribers
