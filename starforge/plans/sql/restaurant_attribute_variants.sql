WITH ls AS (SELECT * FROM ({{clean_long_silver}}) s WHERE license IS NOT NULL),
v AS (SELECT license, count(*) AS variants FROM (SELECT DISTINCT license, dba_name, aka_name, facility_name,
        risk, address, city, state, zip, latitude, longitude FROM ls) d GROUP BY license),
k AS (SELECT license, count(DISTINCT sha256(coalesce(license, 'NA') || '||' || coalesce(dba_name, 'NA') || '||' ||
        coalesce(address, 'NA') || '||' || coalesce(zip, 'NA'))) AS restaurant_keys,
        min(inspection_date) AS first_date, max(inspection_date) AS last_date FROM ls GROUP BY license)
SELECT v.license, CAST(v.variants AS BIGINT) AS variants, CAST(k.restaurant_keys AS BIGINT) AS restaurant_keys,
  k.first_date, k.last_date
FROM v JOIN k USING (license) WHERE v.variants > 1
