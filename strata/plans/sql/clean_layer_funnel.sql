-- clean_layer_funnel
WITH clean_customers AS (
  SELECT CAST(customer_id AS BIGINT) AS customer_id, trim(name, ' ') AS name, trim(sex, ' ') AS sex,
         birth_date, trim(city, ' ') AS city, trim(state, ' ') AS state, signup_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, sex DESC NULLS LAST, birth_date DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
    FROM bronze_customer
    WHERE customer_id IS NOT NULL AND name IS NOT NULL AND birth_date IS NOT NULL AND signup_date IS NOT NULL
  ) WHERE rn = 1
), latest_valid_sales AS (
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
), latest_valid_tickets AS (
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
)
SELECT 'customer' AS feed, (SELECT count(*) FROM bronze_customer) AS raw_rows,
       (SELECT count(*) FROM bronze_customer WHERE customer_id IS NOT NULL AND name IS NOT NULL AND birth_date IS NOT NULL AND signup_date IS NOT NULL) AS valid_rows,
       (SELECT count(DISTINCT customer_id) FROM bronze_customer WHERE customer_id IS NOT NULL AND name IS NOT NULL AND birth_date IS NOT NULL AND signup_date IS NOT NULL) AS kept_keys,
       (SELECT count(*) FROM clean_customers) AS clean_rows
UNION ALL
SELECT 'sale', (SELECT count(*) FROM bronze_sale),
       (SELECT count(*) FROM bronze_sale WHERE sale_id IS NOT NULL AND customer_id IS NOT NULL AND sale_date IS NOT NULL AND quantity > 0 AND amount > 0),
       (SELECT count(DISTINCT sale_id) FROM bronze_sale WHERE sale_id IS NOT NULL AND customer_id IS NOT NULL AND sale_date IS NOT NULL AND quantity > 0 AND amount > 0),
       (SELECT count(*) FROM clean_sales)
UNION ALL
SELECT 'support', (SELECT count(*) FROM bronze_ticket),
       (SELECT count(*) FROM bronze_ticket WHERE ticket_id IS NOT NULL AND customer_id IS NOT NULL),
       (SELECT count(DISTINCT ticket_id) FROM bronze_ticket WHERE ticket_id IS NOT NULL AND customer_id IS NOT NULL),
       (SELECT count(*) FROM clean_support)
