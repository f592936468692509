-- quarterly_product_revenue
WITH clean_customers AS (
  SELECT CAST(customer_id AS BIGINT) AS customer_id, trim(name, ' ') AS name, trim(sex, ' ') AS sex,
         birth_date, trim(city, ' ') AS city, trim(state, ' ') AS state, signup_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, sex DESC NULLS LAST, birth_date DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
    FROM bronze_customer
    WHERE customer_id IS NOT NULL AND name IS NOT NULL AND birth_date IS NOT NULL AND signup_date IS NOT NULL
  ) WHERE rn = 1
),
latest_valid_sales AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, customer_id DESC NULLS LAST, sale_date DESC NULLS LAST, product DESC NULLS LAST, quantity DESC NULLS LAST, amount DESC NULLS LAST) AS rn
    FROM bronze_sale
    WHERE sale_id IS NOT NULL AND customer_id IS NOT NULL AND sale_date IS NOT NULL
      AND quantity > 0 AND amount > 0
  ) WHERE rn = 1
),
clean_sales AS (
  SELECT CAST(sale_id AS BIGINT) AS sale_id, CAST(customer_id AS BIGINT) AS customer_id, sale_date,
         trim(product, ' ') AS product, quantity, amount
  FROM latest_valid_sales
  WHERE customer_id IN (SELECT customer_id FROM clean_customers) AND product IS NOT NULL
),
gold_product_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY product) AS INTEGER) AS product_id, product
  FROM (SELECT DISTINCT product FROM clean_sales)
),
gold_sales_fact AS (
  SELECT s.sale_id, s.customer_id, p.product_id, s.sale_date, s.quantity, s.amount
  FROM clean_sales s LEFT JOIN gold_product_dim p ON s.product = p.product
),
gold_date_dim AS (
  SELECT sale_date AS date, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
         CAST(quarter(sale_date) AS INTEGER) AS quarter, monthname(sale_date) AS month_name,
         CAST(dayofweek(sale_date) + 1 AS INTEGER) AS day_of_week, dayname(sale_date) AS day_name
  FROM (SELECT DISTINCT sale_date FROM clean_sales)
)
SELECT d.year, d.quarter, f.product_id, p.product, count(*) AS sale_count, CAST(sum(f.quantity) AS BIGINT) AS item_count,
       CAST(sum(f.amount) AS DECIMAL(20,2)) AS revenue
FROM gold_sales_fact f JOIN gold_date_dim d ON f.sale_date = d.date JOIN gold_product_dim p ON f.product_id = p.product_id
GROUP BY d.year, d.quarter, f.product_id, p.product
