-- uses: subscriber_history
WITH departures AS (
    SELECT customer_id, valid_from AS left_at FROM subscriber_history
    QUALIFY is_churned = 1 AND lag(is_churned) OVER (PARTITION BY customer_id ORDER BY version) = 0
), absences AS (
    SELECT left_at, (
        SELECT epoch_us(min(valid_from)) // 1000000 FROM subscriber_history AS later
        WHERE later.customer_id = departures.customer_id AND is_churned = 0 AND valid_from > left_at
    ) - epoch_us(left_at) // 1000000 AS seconds_away
    FROM departures
)
SELECT date_trunc('month', make_timestamp(epoch_us(left_at)))::DATE AS month_start,
    count(*) AS departures, count(seconds_away) AS won_back,
    (100 * count(seconds_away) / count(*))::DECIMAL(38, 9)::DECIMAL(18, 2) AS win_back_pct,
    (avg(seconds_away) / 86400)::DECIMAL(38, 9)::DECIMAL(18, 2) AS avg_days_away
FROM absences
GROUP BY ALL
