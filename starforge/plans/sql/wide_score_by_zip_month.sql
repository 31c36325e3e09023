SELECT zip, CAST(year(inspection_date) AS INTEGER) AS year, CAST(month(inspection_date) AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS inspections, avg(inspection_score) AS avg_score,
  CAST(min(inspection_score) AS INTEGER) AS min_score, CAST(max(inspection_score) AS INTEGER) AS max_score,
  CAST(count(*) FILTER (WHERE has_critical_any) AS BIGINT) AS critical_rows,
  CAST(count(*) FILTER (WHERE has_critical_any IS NULL) AS BIGINT) AS unknown_critical_rows
FROM ({{clean_wide_silver}}) ws GROUP BY ALL
