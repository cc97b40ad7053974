-- uses: subscriber_records
SELECT * EXCLUDE (
    raw, source, changed_at, update_id, annual_revenue, lost_annual_revenue, customer_ltv, churn_risk_segment)
FROM subscriber_records
WHERE source = 'extract'
