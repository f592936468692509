-- bronze_row_counts
SELECT 'bronze_customer' AS table_name, count(*) AS row_count FROM bronze_customer
UNION ALL SELECT 'bronze_sale', count(*) FROM bronze_sale
UNION ALL SELECT 'bronze_ticket', count(*) FROM bronze_ticket
