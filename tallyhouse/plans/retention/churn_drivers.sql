-- uses: subscriber_records
WITH subscribers AS (
    SELECT *, avg(is_churned) OVER () AS overall FROM subscriber_records WHERE source = 'extract'
)
SELECT attribute, attribute_value, count(*) AS customer_count, count(*) FILTER (is_churned = 1) AS churned_count,
    avg(100 * is_churned)::DECIMAL(38, 9)::DECIMAL(18, 2) AS churn_rate_pct,
    (avg(is_churned) / nullif(max(overall), 0))::DECIMAL(38, 9)::DECIMAL(18, 2) AS lift,
    sum(lost_annual_revenue)::DECIMAL(18, 2) AS lost_annual_revenue
FROM subscribers UNPIVOT INCLUDE NULLS (attribute_value FOR attribute IN (
    gender, is_senior_citizen, has_partner, has_dependents, contract_type, payment_method, paperless_billing,
    internet_service, has_phone_service, multiple_lines, online_security, online_backup, device_protection,
    tech_support, streaming_tv, streaming_movies, tenure_segment, customer_value_segment))
GROUP BY attribute, attribute_value
