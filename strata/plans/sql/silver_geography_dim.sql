-- silver_geography_dim
WITH silver_geography_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY city, state) AS INTEGER) AS geography_id, city, state
  FROM (SELECT DISTINCT trim(city, ' ') AS city, trim(state, ' ') AS state FROM bronze_customer
        WHERE city IS NOT NULL AND state IS NOT NULL)
)
SELECT * FROM silver_geography_dim
