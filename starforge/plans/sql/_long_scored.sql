SELECT *,
  CAST(CASE
    WHEN upper(results) = 'PASS' THEN 90
    WHEN upper(results) IN ('PASS W/ CONDITIONS', 'PASS W/ CONDITION', 'PASS W/CONDITIONS') THEN 80
    WHEN upper(results) = 'FAIL' THEN 70
    WHEN upper(results) = 'NO ENTRY' THEN 0
  END AS INTEGER) AS violation_score_chicago
FROM (
  SELECT DISTINCT
    inspection_id,
    coalesce(new_dba_name, dba_name) AS dba_name,
    coalesce(new_aka_name, aka_name) AS aka_name,
    coalesce(new_address, address) AS address,
    coalesce(new_city, city) AS city,
    license, facility_name, risk, state, zip, zip AS zip_str,
    inspection_date, inspection_type, results, violations, latitude, longitude, location,
    filename, violation_count, valid_coordinates, valid_zip, violation_code, violation_code2,
    violation_description, load_dt, source_file_path, source_file_name
  FROM insp_long
) base
