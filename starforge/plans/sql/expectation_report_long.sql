WITH s AS ({{_long_scored}}),
r AS (
  SELECT 'dba_name_not_null' AS rule, dba_name IS NOT NULL AS ok FROM s
  UNION ALL SELECT 'inspection_date_not_null', inspection_date IS NOT NULL FROM s
  UNION ALL SELECT 'inspection_type_not_null', inspection_type IS NOT NULL FROM s
  UNION ALL SELECT 'zip_not_null', zip IS NOT NULL FROM s
  UNION ALL SELECT 'zip_valid_flag', coalesce(valid_zip = 'Valid', false) FROM s
  UNION ALL SELECT 'results_not_null', results IS NOT NULL FROM s
)
SELECT rule, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failed
FROM r GROUP BY rule
