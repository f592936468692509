-- silver_product_dim
WITH silver_product_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY product) AS INTEGER) AS product_id, product
  FROM (SELECT DISTINCT trim(product, ' ') AS product FROM bronze_sale WHERE product IS NOT NULL)
)
SELECT * FROM silver_product_dim
