-- uses: subscriber_records
-- Each subscriber's latest record, and whether the base extract knows them.
SELECT *, bool_or(source = 'base') OVER (PARTITION BY customer_id) AS has_base
FROM subscriber_records
WHERE source != 'extract'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
