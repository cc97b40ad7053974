-- uses: scored_subscribers
WITH churned AS (SELECT nullif(sum(is_churned), 0) FROM scored_subscribers)
SELECT cut AS risk_score, count(*) FILTER (risk_score = cut) AS customer_count,
    count(*) FILTER (risk_score = cut AND is_churned = 1) AS churned_count,
    count(*) AS flagged_count,
    avg(100 * is_churned)::DECIMAL(38, 9)::DECIMAL(18, 2) AS precision_pct,
    (100 * sum(is_churned) / (FROM churned))::DECIMAL(38, 9)::DECIMAL(18, 2) AS recall_pct,
    coalesce(sum(12 * monthly_charges * is_churned), 0)::DECIMAL(18, 2) AS lost_revenue_caught
FROM (SELECT DISTINCT risk_score AS cut FROM scored_subscribers) JOIN scored_subscribers ON risk_score >= cut
GROUP BY cut
