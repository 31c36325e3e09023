WITH v AS ({{_visits}}),
p AS (
  SELECT license, inspection_id, inspection_date,
    lag(inspection_id) OVER w AS prev_id, lag(inspection_date) OVER w AS prev_date
  FROM v WINDOW w AS (PARTITION BY license ORDER BY inspection_date, inspection_id)
),
c AS (SELECT DISTINCT license, inspection_id, inspection_date, violation_code
      FROM ({{clean_long_silver}}) ls WHERE license IS NOT NULL AND violation_code IS NOT NULL)
SELECT p.license, c2.violation_code, p.prev_id AS first_inspection_id,
  p.inspection_id AS second_inspection_id, p.inspection_date AS second_date
FROM p
JOIN c c2 ON c2.license = p.license AND c2.inspection_id = p.inspection_id AND c2.inspection_date = p.inspection_date
JOIN c c1 ON c1.license = p.license AND c1.inspection_id = p.prev_id AND c1.inspection_date = p.prev_date
  AND c1.violation_code = c2.violation_code
