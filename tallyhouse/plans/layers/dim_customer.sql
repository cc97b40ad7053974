-- uses: clean_subscribers
SELECT 'CUST-' || customer_id AS customer_key, customer_id, gender, is_senior_citizen, has_partner, has_dependents,
    contract_type, payment_method, paperless_billing, internet_service, has_phone_service, multiple_lines,
    online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies,
    tenure_segment, customer_value_segment
FROM clean_subscribers
