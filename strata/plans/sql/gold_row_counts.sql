-- gold_row_counts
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
gold_product_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY product) AS INTEGER) AS product_id, product
  FROM (SELECT DISTINCT product FROM clean_sales)
),
gold_issue_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY issue_type) AS INTEGER) AS issue_type_id, issue_type
  FROM (SELECT DISTINCT issue_type FROM clean_support)
),
gold_date_dim AS (
  SELECT sale_date AS date, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
         CAST(quarter(sale_date) AS INTEGER) AS quarter, monthname(sale_date) AS month_name,
         CAST(dayofweek(sale_date) + 1 AS INTEGER) AS day_of_week, dayname(sale_date) AS day_name
  FROM (SELECT DISTINCT sale_date FROM clean_sales)
),
gold_sales_fact AS (
  SELECT s.sale_id, s.customer_id, p.product_id, s.sale_date, s.quantity, s.amount
  FROM clean_sales s LEFT JOIN gold_product_dim p ON s.product = p.product
),
monthly_product_sales AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, product,
         count(*) AS sale_count, CAST(sum(quantity) AS BIGINT) AS item_count,
         CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, CAST(CAST((CAST(sum(amount) * 100 AS HUGEINT) * 20000 + count(amount)) // (2 * count(amount)) AS DECIMAL(20,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) AS avg_amount
  FROM clean_sales GROUP BY ALL
),
customer_ranking AS (
  SELECT c.customer_id, c.name, c.state, count(*) AS sale_count,
         CAST(sum(s.amount) AS DECIMAL(20,2)) AS revenue, CAST(CAST((CAST(sum(s.amount) * 100 AS HUGEINT) * 20000 + count(s.amount)) // (2 * count(s.amount)) AS DECIMAL(20,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) AS avg_amount,
         CAST(rank() OVER (ORDER BY sum(s.amount) DESC) AS INTEGER) AS revenue_rank
  FROM clean_customers c JOIN clean_sales s ON c.customer_id = s.customer_id
  GROUP BY c.customer_id, c.name, c.state
),
support_summary AS (
  SELECT issue_type, channel, count(*) AS ticket_count, avg(resolution_minutes) AS avg_resolution_minutes,
         avg(satisfaction) AS avg_satisfaction
  FROM clean_support GROUP BY issue_type, channel
)
SELECT 'gold_customer_dim' AS table_name, count(*) AS row_count FROM clean_customers
UNION ALL SELECT 'gold_date_dim', count(*) FROM gold_date_dim
UNION ALL SELECT 'gold_product_dim', count(*) FROM gold_product_dim
UNION ALL SELECT 'gold_issue_dim', count(*) FROM gold_issue_dim
UNION ALL SELECT 'gold_sales_fact', count(*) FROM gold_sales_fact
UNION ALL SELECT 'gold_support_fact', count(*) FROM clean_support
UNION ALL SELECT 'monthly_product_sales', count(*) FROM monthly_product_sales
UNION ALL SELECT 'customer_ranking', count(*) FROM customer_ranking
UNION ALL SELECT 'support_summary', count(*) FROM support_summary
