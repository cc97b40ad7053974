-- uses: tenure_survival
WITH base AS (
    SELECT row_number() OVER () AS person, contract_type, tenure_months, coalesce(monthly_charges, 0) AS pays
    FROM clean_subscribers
    WHERE is_churned = 0 AND tenure_months >= 0
), weights AS (
    SELECT future.*,
        product(1 - coalesce(churned / at_risk, 0)) OVER (PARTITION BY person ORDER BY months_ahead) AS weight
    FROM (SELECT *, unnest(range(1, 25))::INT AS months_ahead FROM base) AS future
    LEFT JOIN tenure_survival AS known ON known.contract_type IS NOT DISTINCT FROM future.contract_type
        AND known.tenure_months = future.tenure_months::HUGEINT + months_ahead
)
SELECT contract_type, months_ahead, count(*) AS base_customers, sum(weight) AS expected_customers,
    sum(weight * pays) AS expected_monthly_revenue
FROM weights
GROUP BY ALL
