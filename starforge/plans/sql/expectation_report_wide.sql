WITH s AS ({{_wide_past_score}}),
r AS (
  SELECT 'dallas_restaurant_not_null' AS rule, restaurant_name IS NOT NULL AS ok FROM s
  UNION ALL SELECT 'dallas_inspection_date_not_null', inspection_date IS NOT NULL FROM s
  UNION ALL SELECT 'dallas_inspection_type_not_null', inspection_type IS NOT NULL FROM s
  UNION ALL SELECT 'dallas_zip_not_null', zip IS NOT NULL FROM s
  UNION ALL SELECT 'dallas_zip_valid', coalesce(regexp_matches(zip, '^[0-9]{5}\n?\z'), false) FROM s
  UNION ALL SELECT 'dallas_score_le_100', coalesce(inspection_score <= 100, false) FROM s
)
SELECT rule, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failed
FROM r GROUP BY rule
