SELECT 'long' AS feed, inspection_fact_key, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT restaurant_key) AS BIGINT) AS restaurant_keys
FROM ({{long_fact_inspection}}) f GROUP BY inspection_fact_key HAVING count(*) > 1
UNION ALL
SELECT 'wide', inspection_fact_key, CAST(count(*) AS BIGINT), CAST(count(DISTINCT restaurant_key) AS BIGINT)
FROM ({{wide_fact_inspection}}) f GROUP BY inspection_fact_key HAVING count(*) > 1
