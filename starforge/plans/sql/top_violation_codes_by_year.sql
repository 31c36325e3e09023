WITH c AS (
  SELECT CAST(year(inspection_date) AS INTEGER) AS year, violation_code,
    CAST(count(DISTINCT inspection_id) AS BIGINT) AS inspections
  FROM ({{clean_long_silver}}) ls WHERE violation_code IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY inspections DESC, violation_code) AS INTEGER) AS rank FROM c)
SELECT year, rank, violation_code, inspections FROM r WHERE rank <= 10
