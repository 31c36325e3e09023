WITH i AS (
  SELECT zip, CAST(year(inspection_date) AS INTEGER) AS year, CAST(month(inspection_date) AS INTEGER) AS month,
    inspection_id, coalesce(bool_or(violation_score_chicago = 70), false) AS failed
  FROM ({{clean_long_silver}}) ls GROUP BY ALL
)
SELECT zip, year, month, CAST(count(*) AS BIGINT) AS inspections,
  CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed,
  count(*) FILTER (WHERE failed) / count(*) AS fail_rate
FROM i GROUP BY ALL
