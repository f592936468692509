-- latest_sale_per_key
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, customer_id DESC NULLS LAST, sale_date DESC NULLS LAST, product DESC NULLS LAST, quantity DESC NULLS LAST, amount DESC NULLS LAST) AS rn
    FROM bronze_sale WHERE sale_id IS NOT NULL) WHERE rn = 1
)
SELECT CAST(sale_id AS BIGINT) AS sale_id, CAST(customer_id AS BIGINT) AS customer_id, sale_date, product, quantity, amount, source_file, ingested_at FROM latest
