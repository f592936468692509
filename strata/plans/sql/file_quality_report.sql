-- file_quality_report
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE sale_id IS NULL OR customer_id IS NULL OR sale_date IS NULL
                        OR quantity IS NULL OR quantity <= 0 OR amount IS NULL OR amount <= 0) AS invalid_rows,
       count(DISTINCT sale_id) AS distinct_sales, min(ingested_at) AS loaded_at
FROM bronze_sale GROUP BY source_file
