WITH v AS ({{_visits}}),
nxt AS (
  SELECT f.license, f.inspection_id, f.inspection_date AS fail_date,
    (SELECT min(n.inspection_date) FROM v n WHERE n.license = f.license
       AND n.inspection_date > f.inspection_date AND n.inspection_date <= f.inspection_date + 60) AS next_date
  FROM v f WHERE f.failed
)
SELECT x.license, x.inspection_id, x.fail_date,
  (SELECT min(n.inspection_id) FROM v n WHERE n.license = x.license AND n.inspection_date = x.next_date) AS next_inspection_id,
  x.next_date,
  CAST(x.next_date - x.fail_date AS INTEGER) AS days_to_next,
  (SELECT n.passed FROM v n WHERE n.license = x.license AND n.inspection_date = x.next_date
     ORDER BY n.inspection_id LIMIT 1) AS next_passed
FROM nxt x
