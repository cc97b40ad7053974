-- uses: subscriber_records
WITH instants AS (
    SELECT *,
        to_json([contract_type, internet_service, payment_method, monthly_charges::TEXT, is_churned::TEXT]) AS terms
    FROM subscriber_records
    WHERE source != 'extract'
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM instants
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
SELECT customer_id, (row_number() OVER in_time)::INT AS version,
    contract_type, internet_service, payment_method, monthly_charges, is_churned,
    changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
