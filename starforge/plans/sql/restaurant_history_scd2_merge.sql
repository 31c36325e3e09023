WITH ls AS (
  SELECT year(timezone('UTC', load_dt)) AS y, license, inspection_date, inspection_id,
    {'dba_name': dba_name, 'facility_name': facility_name, 'risk': risk, 'address': address, 'zip': zip} AS a
  FROM ({{clean_long_silver}}) WHERE license IS NOT NULL
),
e AS (
  SELECT DISTINCT years.y AS load_year, license, inspection_date, inspection_id, a
  FROM ls JOIN (SELECT DISTINCT y FROM ls) years ON ls.y <= years.y
),
o AS (
  SELECT *, row_number() OVER w AS n, lag(a) OVER w IS DISTINCT FROM a AS starts FROM e
  WINDOW w AS (PARTITION BY load_year, license ORDER BY inspection_date, inspection_id, a.dba_name NULLS FIRST,
    a.facility_name NULLS FIRST, a.risk NULLS FIRST, a.address NULLS FIRST, a.zip NULLS FIRST)
),
h AS (
  SELECT load_year, license, CAST(row_number() OVER w AS INTEGER) AS version, a, inspection_date AS valid_from,
    lead(inspection_date) OVER w AS valid_to, lead(n) OVER w IS NULL AS is_current
  FROM o WHERE starts WINDOW w AS (PARTITION BY load_year, license ORDER BY n)
),
c AS (
  SELECT *, {'a': a, 'f': valid_from, 't': valid_to, 'c': is_current} AS now, lag(now) OVER w AS before,
    row_number() OVER w = 1 AS is_new
  FROM h WINDOW w AS (PARTITION BY license, version ORDER BY load_year)
)
SELECT CAST(load_year AS INTEGER) AS load_year, license, version, CASE WHEN is_new THEN 'insert' ELSE 'update' END AS change,
  a.dba_name AS dba_name, a.facility_name AS facility_name, a.risk AS risk, a.address AS address, a.zip AS zip,
  valid_from, valid_to, is_current
FROM c WHERE is_new OR now IS DISTINCT FROM before
