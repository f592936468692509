-- sale_version_history
SELECT CAST(sale_id AS BIGINT) AS sale_id, CAST(version AS INTEGER) AS version, CAST(customer_id AS BIGINT) AS customer_id,
       sale_date, product, quantity, amount, source_file, ingested_at, version = n AS is_latest
FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at ASC NULLS FIRST, source_file ASC NULLS FIRST, customer_id ASC NULLS FIRST, sale_date ASC NULLS FIRST, product ASC NULLS FIRST, quantity ASC NULLS FIRST, amount ASC NULLS FIRST) AS version,
             count(*) OVER (PARTITION BY sale_id) AS n
      FROM (SELECT DISTINCT * FROM bronze_sale WHERE sale_id IS NOT NULL))
