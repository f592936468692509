-- gold_issue_dim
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
gold_issue_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY issue_type) AS INTEGER) AS issue_type_id, issue_type
  FROM (SELECT DISTINCT issue_type FROM clean_support)
)
SELECT * FROM gold_issue_dim
