-- tied_latest_rows
SELECT 'bronze_customer' AS table_name, CAST(v.customer_id AS BIGINT) AS key_value, v.ingested_at, count(*) AS tied_versions
FROM (SELECT DISTINCT * FROM bronze_customer WHERE customer_id IS NOT NULL) v
JOIN (SELECT customer_id, max(ingested_at) AS ts FROM bronze_customer WHERE customer_id IS NOT NULL GROUP BY customer_id) m
  ON v.customer_id = m.customer_id AND v.ingested_at = m.ts
GROUP BY v.customer_id, v.ingested_at HAVING count(*) >= 2
UNION ALL
SELECT 'bronze_sale' AS table_name, CAST(v.sale_id AS BIGINT) AS key_value, v.ingested_at, count(*) AS tied_versions
FROM (SELECT DISTINCT * FROM bronze_sale WHERE sale_id IS NOT NULL) v
JOIN (SELECT sale_id, max(ingested_at) AS ts FROM bronze_sale WHERE sale_id IS NOT NULL GROUP BY sale_id) m
  ON v.sale_id = m.sale_id AND v.ingested_at = m.ts
GROUP BY v.sale_id, v.ingested_at HAVING count(*) >= 2
UNION ALL
SELECT 'bronze_ticket' AS table_name, CAST(v.ticket_id AS BIGINT) AS key_value, v.ingested_at, count(*) AS tied_versions
FROM (SELECT DISTINCT * FROM bronze_ticket WHERE ticket_id IS NOT NULL) v
JOIN (SELECT ticket_id, max(ingested_at) AS ts FROM bronze_ticket WHERE ticket_id IS NOT NULL GROUP BY ticket_id) m
  ON v.ticket_id = m.ticket_id AND v.ingested_at = m.ts
GROUP BY v.ticket_id, v.ingested_at HAVING count(*) >= 2
