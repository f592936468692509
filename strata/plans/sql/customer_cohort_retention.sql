-- customer_cohort_retention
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
months AS (SELECT DISTINCT customer_id, year(sale_date) * 12 + month(sale_date) - 1 AS active FROM clean_sales),
firsts AS (SELECT customer_id, min(active) AS cohort FROM months GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT cohort // 12 AS cohort_year, cohort % 12 + 1 AS cohort_month, active - cohort AS months_later,
       any_value(cohort_size) AS cohort_size, count(*) AS buyers, count(*) / any_value(cohort_size) AS retention
FROM months JOIN firsts USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, active
