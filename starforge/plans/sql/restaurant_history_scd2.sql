WITH e AS (
  SELECT DISTINCT license, inspection_date, inspection_id, dba_name, facility_name, risk, address, zip
  FROM ({{clean_long_silver}}) ls WHERE license IS NOT NULL
),
o AS (
  SELECT *, CASE WHEN lag(inspection_id) OVER w IS NULL
     OR (lag(dba_name) OVER w IS DISTINCT FROM dba_name) OR (lag(facility_name) OVER w IS DISTINCT FROM facility_name)
     OR (lag(risk) OVER w IS DISTINCT FROM risk) OR (lag(address) OVER w IS DISTINCT FROM address)
     OR (lag(zip) OVER w IS DISTINCT FROM zip) THEN 1 ELSE 0 END AS chg
  FROM e WINDOW w AS (PARTITION BY license ORDER BY inspection_date, inspection_id, dba_name NULLS FIRST,
     facility_name NULLS FIRST, risk NULLS FIRST, address NULLS FIRST, zip NULLS FIRST)
),
n AS (
  SELECT *, sum(chg) OVER (PARTITION BY license ORDER BY inspection_date, inspection_id, dba_name NULLS FIRST,
     facility_name NULLS FIRST, risk NULLS FIRST, address NULLS FIRST, zip NULLS FIRST
     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM o
),
v AS (
  SELECT license, version, first(dba_name) AS dba_name, first(facility_name) AS facility_name,
    first(risk) AS risk, first(address) AS address, first(zip) AS zip, min(inspection_date) AS valid_from
  FROM n GROUP BY license, version
)
SELECT license, CAST(version AS INTEGER) AS version, dba_name, facility_name, risk, address, zip, valid_from,
  lead(valid_from) OVER (PARTITION BY license ORDER BY version) AS valid_to,
  lead(valid_from) OVER (PARTITION BY license ORDER BY version) IS NULL AS is_current
FROM v
