-- implausible_sale_amounts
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
texts AS (SELECT product, count(*) AS sale_count FROM clean_sales GROUP BY product),
spellings AS (
  SELECT product,
         first_value(product) OVER (PARTITION BY lower(nfc_normalize(trim(product, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))) ORDER BY sale_count DESC, encode(product)) AS standard_product,
         sale_count
  FROM texts
),
sales AS (
  SELECT c.* REPLACE (s.standard_product AS product) FROM clean_sales c JOIN spellings s USING (product)
),
priced AS (
  SELECT *, (2 * CAST(amount * 100 AS BIGINT) + quantity) // (2 * quantity) AS cents FROM sales
),
ranked AS (
  SELECT product, cents, row_number() OVER (PARTITION BY product ORDER BY cents) AS place,
         count(*) OVER (PARTITION BY product) AS n
  FROM priced
),
usual AS (SELECT product, cents AS usual_cents FROM ranked WHERE place = (n + 1) // 2)
SELECT sale_id, customer_id, sale_date, product, quantity, amount,
       CAST(cents * 0.01 AS DECIMAL(10,2)) AS unit_price, CAST(usual_cents * 0.01 AS DECIMAL(10,2)) AS usual_price
FROM priced JOIN usual USING (product)
WHERE cents > 10 * usual_cents OR cents * 10 < usual_cents
