SELECT license, inspection_id, inspection_date,
  lag(inspection_id) OVER w AS previous_inspection_id,
  lag(inspection_date) OVER w AS previous_date,
  CAST(inspection_date - lag(inspection_date) OVER w AS INTEGER) AS gap_days
FROM ({{_visits}}) v
WINDOW w AS (PARTITION BY license ORDER BY inspection_date, inspection_id)
