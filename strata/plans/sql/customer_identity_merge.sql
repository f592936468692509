-- customer_identity_merge
WITH clean_customers AS (
  SELECT CAST(customer_id AS BIGINT) AS customer_id, trim(name, ' ') AS name, trim(sex, ' ') AS sex,
         birth_date, trim(city, ' ') AS city, trim(state, ' ') AS state, signup_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, sex DESC NULLS LAST, birth_date DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
    FROM bronze_customer
    WHERE customer_id IS NOT NULL AND name IS NOT NULL AND birth_date IS NOT NULL AND signup_date IS NOT NULL
  ) WHERE rn = 1
),
latest_valid_tickets AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, customer_id DESC NULLS LAST, channel DESC NULLS LAST, issue_type DESC NULLS LAST, resolution_minutes DESC NULLS LAST, satisfaction DESC NULLS LAST) AS rn
    FROM bronze_ticket
    WHERE ticket_id IS NOT NULL AND customer_id IS NOT NULL
  ) WHERE rn = 1
),
clean_support AS (
  SELECT CAST(ticket_id AS BIGINT) AS ticket_id, CAST(customer_id AS BIGINT) AS customer_id,
         trim(channel, ' ') AS channel, trim(issue_type, ' ') AS issue_type, resolution_minutes, satisfaction
  FROM latest_valid_tickets
  WHERE customer_id IN (SELECT customer_id FROM clean_customers) AND issue_type IS NOT NULL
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
keyed AS (
  SELECT *, lower(nfc_normalize(trim(name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))) AS name_key FROM clean_customers
),
people AS (
  SELECT customer_id, name,
         CASE WHEN name_key = '' THEN customer_id
              ELSE min(customer_id) OVER (PARTITION BY birth_date, name_key) END AS person_id
  FROM keyed
),
sold AS (SELECT customer_id, count(*) AS sales, sum(amount) AS paid FROM clean_sales GROUP BY customer_id),
helped AS (SELECT customer_id, count(*) AS tickets FROM clean_support GROUP BY customer_id)
SELECT person_id, count(*) AS customer_count, max(name) FILTER (customer_id = person_id) AS name,
       coalesce(sum(sales), 0) AS sale_count, coalesce(sum(paid), 0) AS revenue, coalesce(sum(tickets), 0) AS ticket_count
FROM people LEFT JOIN sold USING (customer_id) LEFT JOIN helped USING (customer_id)
GROUP BY person_id
