-- uses: deduplicate_subscribers
-- Clean records with their churn measures, from the whole extract, its latest row per id ('base') and the updates.
WITH records AS (
    SELECT *, 'extract' AS source FROM raw_subscribers
    UNION ALL BY NAME SELECT *, 'base' AS source FROM deduplicate_subscribers
    UNION ALL BY NAME SELECT *, 'update' AS source FROM subscriber_updates
), readable AS (
    SELECT *, records AS raw,
        regexp_extract(COLUMNS('^(tenuremonths|monthlycharges|totalcharges)$'),
            '^[\s\v]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v]*$', 1) AS "number_\1"
    FROM records
    WHERE trim(customerid, ' ') != ''
)
SELECT
    customerid AS customer_id,
    upper(trim(gender, ' ')) AS gender,
    CASE seniorcitizen WHEN '1' THEN 'Yes' WHEN '0' THEN 'No' ELSE 'Unknown' END AS is_senior_citizen,
    upper(trim(partner, ' ')) AS has_partner,
    upper(trim(dependents, ' ')) AS has_dependents,
    try_cast(try_cast(number_tenuremonths AS DECIMAL(38, 0)) AS BIGINT) AS tenure_months,
    trim(contract, ' ') AS contract_type,
    upper(trim(paperlessbilling, ' ')) AS paperless_billing,
    trim(paymentmethod, ' ') AS payment_method,
    upper(trim(phoneservice, ' ')) AS has_phone_service,
    upper(trim(multiplelines, ' ')) AS multiple_lines,
    trim(internetservice, ' ') AS internet_service,
    upper(trim(onlinesecurity, ' ')) AS online_security,
    upper(trim(onlinebackup, ' ')) AS online_backup,
    upper(trim(deviceprotection, ' ')) AS device_protection,
    upper(trim(techsupport, ' ')) AS tech_support,
    upper(trim(streamingtv, ' ')) AS streaming_tv,
    upper(trim(streamingmovies, ' ')) AS streaming_movies,
    try_cast(number_monthlycharges AS DECIMAL(10, 2)) AS monthly_charges,
    try_cast(number_totalcharges AS DECIMAL(10, 2)) AS total_charges,
    upper(trim(churn, ' ')) AS churn_flag,
    if(churn_flag = 'YES', 1, 0) AS is_churned,
    CASE
        WHEN tenure_months <= 12 THEN '0-12 Months'
        WHEN tenure_months <= 24 THEN '13-24 Months'
        WHEN tenure_months <= 48 THEN '25-48 Months'
        ELSE '48+ Months'
    END AS tenure_segment,
    CASE
        WHEN try_cast(number_monthlycharges AS DECIMAL(38, 0)) < 35 THEN 'Low Value'
        WHEN try_cast(number_monthlycharges AS DECIMAL(38, 0)) < 65 THEN 'Mid Value'
        ELSE 'High Value'
    END AS customer_value_segment,
    'VALID' AS record_quality,
    (12 * monthly_charges)::DECIMAL(18, 2) AS annual_revenue,
    if(is_churned = 1, annual_revenue, 0) AS lost_annual_revenue,
    try_cast(if(is_churned = 1, total_charges, tenure_months * monthly_charges) AS DECIMAL(18, 2)) AS customer_ltv,
    if(contract_type = 'Month-to-month' AND tenure_months <= 24,
        if(tenure_months <= 12 AND monthly_charges > 65, 'High Risk', 'Medium Risk'), 'Low Risk') AS churn_risk_segment,
    raw, source, changed_at, update_id
FROM readable
