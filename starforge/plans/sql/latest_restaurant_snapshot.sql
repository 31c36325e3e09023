WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY license ORDER BY load_dt DESC, inspection_date DESC NULLS LAST,
     inspection_id DESC, dba_name NULLS FIRST, aka_name NULLS FIRST, facility_name NULLS FIRST,
     risk NULLS FIRST, address NULLS FIRST, city NULLS FIRST, state NULLS FIRST, zip NULLS FIRST,
     latitude NULLS FIRST, longitude NULLS FIRST) AS rn
  FROM ({{clean_long_silver}}) ls WHERE license IS NOT NULL
)
SELECT license, dba_name, aka_name, facility_name, risk, address, city, state, zip, latitude, longitude,
  load_dt AS last_load_dt FROM r WHERE rn = 1
