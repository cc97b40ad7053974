-- uses: subscriber_records
SELECT contract_type, count(*) AS total_customers,
    count(*) FILTER (is_churned = 1) AS churned_customers,
    count(*) FILTER (is_churned = 0) AS retained_customers,
    avg(100 * is_churned)::DECIMAL(38, 9)::DECIMAL(18, 2) AS churn_rate_pct,
    avg(monthly_charges)::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_monthly_charges,
    avg(tenure_months)::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_tenure_months,
    sum(lost_annual_revenue)::DECIMAL(18, 2) AS total_lost_revenue,
    avg(customer_ltv)::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_customer_ltv
FROM subscriber_records
WHERE source = 'extract'
GROUP BY ALL
