-- uses: current_records
WITH pairs AS (
    SELECT coalesce(if(base.is_churned = 1, 'Churned', base.churn_risk_segment), 'New') AS from_state,
        if(today.is_churned = 1, 'Churned', today.churn_risk_segment) AS to_state,
        count(*) AS customer_count
    FROM current_records AS today
    LEFT JOIN (FROM subscriber_records WHERE source = 'base') AS base USING (customer_id)
    GROUP BY ALL
)
SELECT *, (100 * customer_count / sum(customer_count) OVER origin)::DECIMAL(38, 9)::DECIMAL(18, 2) AS share_pct
FROM pairs
WINDOW origin AS (PARTITION BY from_state)
