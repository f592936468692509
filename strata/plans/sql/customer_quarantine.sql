-- customer_quarantine
SELECT CAST(customer_id AS BIGINT) AS customer_id, name, sex, birth_date, city, state, signup_date, source_file, ingested_at,
       CASE WHEN customer_id IS NULL THEN 'missing_customer_id'
            WHEN name IS NULL THEN 'missing_name'
            WHEN birth_date IS NULL THEN 'missing_birth_date'
            ELSE 'missing_signup_date' END AS reason
FROM bronze_customer
WHERE customer_id IS NULL OR name IS NULL OR birth_date IS NULL OR signup_date IS NULL
