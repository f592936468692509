-- sales_quarantine
SELECT CAST(sale_id AS BIGINT) AS sale_id, CAST(customer_id AS BIGINT) AS customer_id, sale_date, product, quantity, amount,
       source_file, ingested_at,
       CASE WHEN sale_id IS NULL THEN 'missing_sale_id'
            WHEN customer_id IS NULL THEN 'missing_customer_id'
            WHEN sale_date IS NULL THEN 'missing_sale_date'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
            WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount' END AS reason
FROM bronze_sale
WHERE sale_id IS NULL OR customer_id IS NULL OR sale_date IS NULL
   OR quantity IS NULL OR quantity <= 0 OR amount IS NULL OR amount <= 0
