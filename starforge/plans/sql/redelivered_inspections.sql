SELECT inspection_id, CAST(count(DISTINCT source_file_path) AS BIGINT) AS files,
  min(load_dt) AS first_load_dt, max(load_dt) AS last_load_dt
FROM insp_long GROUP BY inspection_id HAVING count(DISTINCT source_file_path) > 1
