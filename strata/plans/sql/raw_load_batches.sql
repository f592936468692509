-- raw_load_batches
SELECT 'bronze_customer' AS table_name, ingested_at, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(DISTINCT customer_id) AS distinct_keys, count(*) FILTER (WHERE customer_id IS NULL) AS rows_without_key
FROM bronze_customer GROUP BY ingested_at
UNION ALL
SELECT 'bronze_sale' AS table_name, ingested_at, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(DISTINCT sale_id) AS distinct_keys, count(*) FILTER (WHERE sale_id IS NULL) AS rows_without_key
FROM bronze_sale GROUP BY ingested_at
UNION ALL
SELECT 'bronze_ticket' AS table_name, ingested_at, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(DISTINCT ticket_id) AS distinct_keys, count(*) FILTER (WHERE ticket_id IS NULL) AS rows_without_key
FROM bronze_ticket GROUP BY ingested_at
