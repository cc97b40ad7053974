-- uses: clean_subscribers
WITH cells AS (
    SELECT contract_type, tenure_months,
        (sum(count(*)) OVER (PARTITION BY contract_type ORDER BY tenure_months DESC))::BIGINT AS at_risk,
        count(*) FILTER (is_churned = 1) AS churned, count(*) FILTER (is_churned = 0) AS censored
    FROM clean_subscribers
    WHERE tenure_months >= 0
    GROUP BY contract_type, tenure_months
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY contract_type ORDER BY tenure_months) AS survival
FROM cells
