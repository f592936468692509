-- invalid_field_report
SELECT 'customer' AS feed, file_name, line_number, 'customer_id' AS column_name, customer_id AS raw_value
FROM (SELECT * FROM (SELECT *, min(file_modified_at) OVER (PARTITION BY file_name) AS first_version FROM landing_customer)
   WHERE file_modified_at = first_version AND file_name LIKE 'customers%.csv')
WHERE (customer_id IS NOT NULL AND NOT coalesce(regexp_full_match(customer_id, '\s*[+-]?[0-9]+\s*') AND try_cast(trim(customer_id, ' 	
') AS INTEGER) IS NOT NULL, false))
UNION ALL
SELECT 'customer' AS feed, file_name, line_number, 'birth_date' AS column_name, birth_date AS raw_value
FROM (SELECT * FROM (SELECT *, min(file_modified_at) OVER (PARTITION BY file_name) AS first_version FROM landing_customer)
   WHERE file_modified_at = first_version AND file_name LIKE 'customers%.csv')
WHERE (birth_date IS NOT NULL AND NOT coalesce(regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(birth_date AS DATE) IS NOT NULL, false))
UNION ALL
SELECT 'customer' AS feed, file_name, line_number, 'signup_date' AS column_name, signup_date AS raw_value
FROM (SELECT * FROM (SELECT *, min(file_modified_at) OVER (PARTITION BY file_name) AS first_version FROM landing_customer)
   WHERE file_modified_at = first_version AND file_name LIKE 'customers%.csv')
WHERE (signup_date IS NOT NULL AND NOT coalesce(regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(signup_date AS DATE) IS NOT NULL, false))
UNION ALL
SELECT 'sale' AS feed, file_name, line_number, 'sale_id' AS column_name, sale_id AS raw_value
FROM (SELECT * FROM (SELECT *, min(file_modified_at) OVER (PARTITION BY file_name) AS first_version FROM landing_sale)
   WHERE file_modified_at = first_version AND file_name LIKE 'sales%.csv')
WHERE (sale_id IS NOT NULL AND NOT coalesce(regexp_full_match(sale_id, '\s*[+-]?[0-9]+\s*') AND try_cast(trim(sale_id, ' 	
') AS INTEGER) IS NOT NULL, false))
UNION ALL
SELECT 'sale' AS feed, file_name, line_number, 'customer_id' AS column_name, customer_id AS raw_value
FROM (SELECT * FROM (SELECT *, min(file_modified_at) OVER (PARTITION BY file_name) AS first_version FROM landing_sale)
   WHERE file_modified_at = first_version AND file_name LIKE 'sales%.csv')
WHERE (customer_id IS NOT NULL AND NOT coalesce(regexp_full_match(customer_id, '\s*[+-]?[0-9]+\s*') AND try_cast(trim(customer_id, ' 	
') AS INTEGER) IS NOT NULL, false))
UNION ALL
SELECT 'sale' AS feed, file_name, line_number, 'sale_date' AS column_name, sale_date AS raw_value
FROM (SELECT * FROM (SELECT *, min(file_modified_at) OVER (PARTITION BY file_name) AS first_version FROM landing_sale)
   WHERE file_modified_at = first_version AND file_name LIKE 'sales%.csv')
WHERE (sale_date IS NOT NULL AND NOT coalesce(regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(sale_date AS DATE) IS NOT NULL, false))
UNION ALL
SELECT 'sale' AS feed, file_name, line_number, 'quantity' AS column_name, quantity AS raw_value
FROM (SELECT * FROM (SELECT *, min(file_modified_at) OVER (PARTITION BY file_name) AS first_version FROM landing_sale)
   WHERE file_modified_at = first_version AND file_name LIKE 'sales%.csv')
WHERE (quantity IS NOT NULL AND NOT coalesce(regexp_full_match(quantity, '\s*[+-]?[0-9]+\s*') AND try_cast(trim(quantity, ' 	
') AS INTEGER) IS NOT NULL, false))
UNION ALL
SELECT 'sale' AS feed, file_name, line_number, 'amount' AS column_name, amount AS raw_value
FROM (SELECT * FROM (SELECT *, min(file_modified_at) OVER (PARTITION BY file_name) AS first_version FROM landing_sale)
   WHERE file_modified_at = first_version AND file_name LIKE 'sales%.csv')
WHERE (amount IS NOT NULL AND NOT coalesce(regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?') AND try_cast(amount AS DECIMAL(10,2)) IS NOT NULL, false))
UNION ALL
SELECT 'support' AS feed, file_name, line_number, 'ticket_id' AS column_name, ticket_id AS raw_value
FROM (SELECT * FROM (SELECT *, min(file_modified_at) OVER (PARTITION BY file_name) AS first_version FROM landing_ticket)
   WHERE file_modified_at = first_version AND file_name LIKE 'support%.csv')
WHERE (ticket_id IS NOT NULL AND NOT coalesce(regexp_full_match(ticket_id, '\s*[+-]?[0-9]+\s*') AND try_cast(trim(ticket_id, ' 	
') AS INTEGER) IS NOT NULL, false))
UNION ALL
SELECT 'support' AS feed, file_name, line_number, 'customer_id' AS column_name, customer_id AS raw_value
FROM (SELECT * FROM (SELECT *, min(file_modified_at) OVER (PARTITION BY file_name) AS first_version FROM landing_ticket)
   WHERE file_modified_at = first_version AND file_name LIKE 'support%.csv')
WHERE (customer_id IS NOT NULL AND NOT coalesce(regexp_full_match(customer_id, '\s*[+-]?[0-9]+\s*') AND try_cast(trim(customer_id, ' 	
') AS INTEGER) IS NOT NULL, false))
UNION ALL
SELECT 'support' AS feed, file_name, line_number, 'resolution_minutes' AS column_name, resolution_minutes AS raw_value
FROM (SELECT * FROM (SELECT *, min(file_modified_at) OVER (PARTITION BY file_name) AS first_version FROM landing_ticket)
   WHERE file_modified_at = first_version AND file_name LIKE 'support%.csv')
WHERE (resolution_minutes IS NOT NULL AND NOT coalesce(regexp_full_match(resolution_minutes, '\s*[+-]?[0-9]+\s*') AND try_cast(trim(resolution_minutes, ' 	
') AS INTEGER) IS NOT NULL, false))
UNION ALL
SELECT 'support' AS feed, file_name, line_number, 'satisfaction' AS column_name, satisfaction AS raw_value
FROM (SELECT * FROM (SELECT *, min(file_modified_at) OVER (PARTITION BY file_name) AS first_version FROM landing_ticket)
   WHERE file_modified_at = first_version AND file_name LIKE 'support%.csv')
WHERE (satisfaction IS NOT NULL AND NOT coalesce(regexp_full_match(satisfaction, '\s*[+-]?[0-9]+\s*') AND try_cast(trim(satisfaction, ' 	
') AS INTEGER) IS NOT NULL, false))
