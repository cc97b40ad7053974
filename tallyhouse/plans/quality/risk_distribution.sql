-- uses: subscriber_records
SELECT churn_risk_segment, count(*) AS customer_count,
    avg(monthly_charges)::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_monthly_charges,
    sum(lost_annual_revenue)::DECIMAL(18, 2) AS revenue_at_risk
FROM subscriber_records
WHERE source = 'extract'
GROUP BY ALL
