-- uses: subscriber_records
WITH records AS (
    SELECT customer_id, changed_at, update_id, if(is_churned = 0, coalesce(monthly_charges, 0), NULL) AS pays,
        date_trunc('month', make_timestamp(epoch_us(changed_at)))::DATE AS month
    FROM subscriber_records
    WHERE source != 'extract'
), snapshots AS (
    SELECT month_start,
        last(pays ORDER BY changed_at NULLS FIRST, update_id) FILTER (month IS DISTINCT FROM month_start) AS before,
        last(pays ORDER BY changed_at NULLS FIRST, update_id) AS after
    FROM (SELECT DISTINCT month AS month_start FROM records WHERE month IS NOT NULL)
    JOIN records ON coalesce(month, '-infinity') <= month_start
    GROUP BY month_start, customer_id
)
SELECT month_start, coalesce(sum(before), 0)::DECIMAL(18, 2) AS opening_mrr,
    sum(if(before IS NULL, coalesce(after, 0), 0))::DECIMAL(18, 2) AS gained_mrr,
    sum(if(after > before, after - before, 0))::DECIMAL(18, 2) AS expansion_mrr,
    sum(if(after < before, before - after, 0))::DECIMAL(18, 2) AS contraction_mrr,
    sum(if(after IS NULL, coalesce(before, 0), 0))::DECIMAL(18, 2) AS lost_mrr,
    coalesce(sum(after), 0)::DECIMAL(18, 2) AS closing_mrr
FROM snapshots
GROUP BY month_start
