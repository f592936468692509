-- rewritten_file_audit
SELECT 'customer' AS feed, file_name, count(DISTINCT file_modified_at) AS versions, min(file_modified_at) AS first_arrival,
       max(file_modified_at) AS last_arrival, count(*) FILTER (WHERE file_modified_at > first) AS ignored_lines
FROM (SELECT *, min(file_modified_at) OVER (PARTITION BY file_name) AS first FROM landing_customer)
GROUP BY file_name HAVING count(DISTINCT file_modified_at) > 1
UNION ALL
SELECT 'sale' AS feed, file_name, count(DISTINCT file_modified_at) AS versions, min(file_modified_at) AS first_arrival,
       max(file_modified_at) AS last_arrival, count(*) FILTER (WHERE file_modified_at > first) AS ignored_lines
FROM (SELECT *, min(file_modified_at) OVER (PARTITION BY file_name) AS first FROM landing_sale)
GROUP BY file_name HAVING count(DISTINCT file_modified_at) > 1
UNION ALL
SELECT 'support' AS feed, file_name, count(DISTINCT file_modified_at) AS versions, min(file_modified_at) AS first_arrival,
       max(file_modified_at) AS last_arrival, count(*) FILTER (WHERE file_modified_at > first) AS ignored_lines
FROM (SELECT *, min(file_modified_at) OVER (PARTITION BY file_name) AS first FROM landing_ticket)
GROUP BY file_name HAVING count(DISTINCT file_modified_at) > 1
