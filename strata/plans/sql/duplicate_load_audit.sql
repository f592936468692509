-- duplicate_load_audit
SELECT 'bronze_customer' AS table_name, CAST(customer_id AS BIGINT) AS key_value, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS version_count,
       min(ingested_at) AS first_loaded, max(ingested_at) AS last_loaded
FROM (SELECT *, count(*) AS copies FROM bronze_customer WHERE customer_id IS NOT NULL GROUP BY ALL)
GROUP BY customer_id HAVING sum(copies) > 1
UNION ALL
SELECT 'bronze_sale' AS table_name, CAST(sale_id AS BIGINT) AS key_value, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS version_count,
       min(ingested_at) AS first_loaded, max(ingested_at) AS last_loaded
FROM (SELECT *, count(*) AS copies FROM bronze_sale WHERE sale_id IS NOT NULL GROUP BY ALL)
GROUP BY sale_id HAVING sum(copies) > 1
UNION ALL
SELECT 'bronze_ticket' AS table_name, CAST(ticket_id AS BIGINT) AS key_value, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS version_count,
       min(ingested_at) AS first_loaded, max(ingested_at) AS last_loaded
FROM (SELECT *, count(*) AS copies FROM bronze_ticket WHERE ticket_id IS NOT NULL GROUP BY ALL)
GROUP BY ticket_id HAVING sum(copies) > 1
