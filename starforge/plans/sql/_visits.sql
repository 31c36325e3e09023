SELECT license, inspection_id, inspection_date,
  coalesce(bool_or(violation_score_chicago = 70), false) AS failed,
  coalesce(bool_or(violation_score_chicago IN (80, 90)), false) AS passed
FROM ({{clean_long_silver}}) ls WHERE license IS NOT NULL
GROUP BY ALL
