-- silver_issue_dim
WITH silver_issue_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY issue_type) AS INTEGER) AS issue_type_id, issue_type
  FROM (SELECT DISTINCT trim(issue_type, ' ') AS issue_type FROM bronze_ticket WHERE issue_type IS NOT NULL)
)
SELECT * FROM silver_issue_dim
