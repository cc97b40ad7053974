SELECT contract AS raw_contract, gender AS raw_gender, trim(raw_contract, ' ') AS contract_type,
    upper(trim(raw_gender, ' ')) AS gender, count(*) AS row_count
FROM raw_subscribers
WHERE trim(customerid, ' ') != ''
GROUP BY 1, 2
