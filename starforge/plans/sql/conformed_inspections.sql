SELECT 'long' AS feed, inspection_id, max(dba_name) AS restaurant_name, max(address) AS address, max(zip) AS zip,
  max(inspection_date) AS inspection_date, max(inspection_type) AS inspection_type,
  CAST(max(violation_score_chicago) AS INTEGER) AS score,
  CAST(count(DISTINCT violation_code) AS INTEGER) AS violations, max(source_file_name) AS source_file_name
FROM ({{clean_long_silver}}) ls GROUP BY inspection_id, load_dt, source_file_path
UNION ALL
SELECT 'wide', CAST(NULL AS BIGINT), restaurant_name, street_address, zip, inspection_date, inspection_type,
  inspection_score, violation_count, source_file_name
FROM ({{clean_wide_silver}}) ws
