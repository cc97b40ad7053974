-- uses: subscriber_records
WITH totals AS (
    SELECT count(*) FILTER (is_churned = 1) AS churned_customers,
        sum(lost_annual_revenue)::DECIMAL(18, 2) AS revenue_at_risk,
        count(*) FILTER (churn_risk_segment = 'High Risk') AS high_risk_customers,
        avg(customer_ltv) FILTER (contract_type = 'Two year') AS two_year,
        avg(customer_ltv) FILTER (contract_type = 'Month-to-month') AS no_term
    FROM subscriber_records
    WHERE source = 'extract'
)
SELECT * EXCLUDE (two_year, no_term),
    two_year::DECIMAL(38, 9)::DECIMAL(18, 2) AS two_year_avg_ltv,
    no_term::DECIMAL(38, 9)::DECIMAL(18, 2) AS month_to_month_avg_ltv,
    (two_year / nullif(no_term, 0))::DECIMAL(38, 9)::DECIMAL(18, 2) AS ltv_ratio
FROM totals
