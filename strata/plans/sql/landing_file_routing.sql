-- landing_file_routing
SELECT 'customer' AS feed, file_name, file_name LIKE 'customers%.csv' AS by_glob, starts_with(file_name, 'customers') AS by_prefix,
       count(*) FILTER (WHERE file_modified_at = first) AS lines
FROM (SELECT *, min(file_modified_at) OVER (PARTITION BY file_name) AS first FROM landing_customer)
GROUP BY file_name
UNION ALL
SELECT 'sale' AS feed, file_name, file_name LIKE 'sales%.csv' AS by_glob, starts_with(file_name, 'sales') AS by_prefix,
       count(*) FILTER (WHERE file_modified_at = first) AS lines
FROM (SELECT *, min(file_modified_at) OVER (PARTITION BY file_name) AS first FROM landing_sale)
GROUP BY file_name
UNION ALL
SELECT 'support' AS feed, file_name, file_name LIKE 'support%.csv' AS by_glob, starts_with(file_name, 'support') AS by_prefix,
       count(*) FILTER (WHERE file_modified_at = first) AS lines
FROM (SELECT *, min(file_modified_at) OVER (PARTITION BY file_name) AS first FROM landing_ticket)
GROUP BY file_name
