WITH c AS (
  SELECT zip, CAST(year(inspection_date) AS INTEGER) AS year, license,
    CAST(count(DISTINCT (inspection_id, violation_code)) AS BIGINT) AS citations
  FROM ({{clean_long_silver}}) ls WHERE license IS NOT NULL AND violation_code IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY zip, year ORDER BY citations DESC, license) AS INTEGER) AS rank FROM c)
SELECT zip, year, rank, license, citations FROM r WHERE rank <= 5
