-- uses: subscriber_records
SELECT customer_value_segment, contract_type, count(*) AS customer_count,
    avg(customer_ltv)::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_ltv,
    min(customer_ltv) AS min_ltv, max(customer_ltv) AS max_ltv, sum(customer_ltv)::DECIMAL(18, 2) AS total_ltv,
    avg(tenure_months)::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_tenure_months,
    avg(monthly_charges)::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_monthly_charges,
    count(*) FILTER (is_churned = 1) AS churned_count,
    avg(100 * is_churned)::DECIMAL(38, 9)::DECIMAL(18, 2) AS churn_rate_pct
FROM subscriber_records
WHERE source = 'extract'
GROUP BY ALL
