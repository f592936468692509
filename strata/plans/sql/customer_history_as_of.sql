-- customer_history_as_of
WITH ordered AS (
  SELECT CAST(customer_id AS BIGINT) AS customer_id, trim(name, ' ') AS name, trim(sex, ' ') AS sex, birth_date,
         trim(city, ' ') AS city, trim(state, ' ') AS state, signup_date, ingested_at,
         row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at ASC NULLS FIRST, source_file ASC NULLS FIRST, name ASC NULLS FIRST, sex ASC NULLS FIRST, birth_date ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, signup_date ASC NULLS FIRST) AS arrival
  FROM (SELECT DISTINCT * FROM bronze_customer
        WHERE customer_id IS NOT NULL AND name IS NOT NULL AND birth_date IS NOT NULL AND signup_date IS NOT NULL)
), flagged AS (
  SELECT *, CASE WHEN arrival > 1 AND name IS NOT DISTINCT FROM lag(name) OVER w AND sex IS NOT DISTINCT FROM lag(sex) OVER w AND birth_date IS NOT DISTINCT FROM lag(birth_date) OVER w AND city IS NOT DISTINCT FROM lag(city) OVER w AND state IS NOT DISTINCT FROM lag(state) OVER w AND signup_date IS NOT DISTINCT FROM lag(signup_date) OVER w THEN 0 ELSE 1 END AS starts
  FROM ordered WINDOW w AS (PARTITION BY customer_id ORDER BY arrival)
),
versions AS (SELECT * EXCLUDE (ingested_at, starts), ingested_at AS valid_from FROM flagged WHERE starts = 1)
SELECT customer_id, name, sex, birth_date, city, state, signup_date, valid_from
FROM versions WHERE valid_from <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY arrival DESC) = 1
