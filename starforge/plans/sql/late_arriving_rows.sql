SELECT 'long' AS feed, inspection_id, inspection_date, load_dt, source_file_name,
  CAST(CAST(timezone('UTC', load_dt) AS DATE) - inspection_date AS INTEGER) AS days_late
FROM insp_long WHERE inspection_date IS NOT NULL AND CAST(timezone('UTC', load_dt) AS DATE) - inspection_date > 60
UNION ALL
SELECT 'wide', CAST(NULL AS BIGINT), inspection_date, load_dt, source_file_name,
  CAST(CAST(timezone('UTC', load_dt) AS DATE) - inspection_date AS INTEGER)
FROM insp_wide WHERE inspection_date IS NOT NULL AND CAST(timezone('UTC', load_dt) AS DATE) - inspection_date > 60
