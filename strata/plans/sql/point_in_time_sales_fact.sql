-- point_in_time_sales_fact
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
ordered AS (
  SELECT CAST(customer_id AS BIGINT) AS customer_id, trim(name, ' ') AS name, trim(sex, ' ') AS sex, birth_date,
         trim(city, ' ') AS city, trim(state, ' ') AS state, signup_date, ingested_at,
         row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at ASC NULLS FIRST, source_file ASC NULLS FIRST, name ASC NULLS FIRST, sex ASC NULLS FIRST, birth_date ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, signup_date ASC NULLS FIRST) AS arrival
  FROM (SELECT DISTINCT * FROM bronze_customer
        WHERE customer_id IS NOT NULL AND name IS NOT NULL AND birth_date IS NOT NULL AND signup_date IS NOT NULL)
), flagged AS (
  SELECT *, CASE WHEN arrival > 1 AND name IS NOT DISTINCT FROM lag(name) OVER w AND sex IS NOT DISTINCT FROM lag(sex) OVER w AND birth_date IS NOT DISTINCT FROM lag(birth_date) OVER w AND city IS NOT DISTINCT FROM lag(city) OVER w AND state IS NOT DISTINCT FROM lag(state) OVER w AND signup_date IS NOT DISTINCT FROM lag(signup_date) OVER w THEN 0 ELSE 1 END AS starts
  FROM ordered WINDOW w AS (PARTITION BY customer_id ORDER BY arrival)
),
versions AS (SELECT * EXCLUDE (ingested_at, starts), ingested_at AS valid_from FROM flagged WHERE starts = 1),
placed AS (
  SELECT sale_id, s.customer_id, sale_date, amount, city, state, valid_from,
         CAST(valid_from AS DATE) <= sale_date AS in_time, arrival
  FROM clean_sales s JOIN versions v ON s.customer_id = v.customer_id
)
SELECT sale_id, customer_id, sale_date, amount, city, state, valid_from AS customer_valid_from
FROM placed
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY in_time DESC,
                           CASE WHEN in_time THEN -arrival END,
                           valid_from, arrival DESC) = 1
