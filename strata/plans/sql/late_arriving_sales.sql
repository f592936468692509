-- late_arriving_sales
SELECT CAST(year(d) AS INTEGER) AS load_year, CAST(month(d) AS INTEGER) AS load_month, count(*) AS rows,
       count(*) FILTER (WHERE delay > 30) AS late_rows, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS d,
             date_diff('day', sale_date, CAST(timezone('UTC', ingested_at) AS DATE)) AS delay
      FROM bronze_sale WHERE sale_date IS NOT NULL)
GROUP BY ALL
