SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN coalesce(NOT (inspection_score >= 90 AND violation_count > 3), false) = false
           THEN 'score_ge_90_max_3_violations' END,
      CASE WHEN restaurant_name IS NULL THEN 'dallas_restaurant_not_null' END,
      CASE WHEN inspection_date IS NULL THEN 'dallas_inspection_date_not_null' END,
      CASE WHEN inspection_type IS NULL THEN 'dallas_inspection_type_not_null' END,
      CASE WHEN zip IS NULL THEN 'dallas_zip_not_null' END,
      CASE WHEN coalesce(regexp_matches(zip, '^[0-9]{5}\n?\z'), false) = false THEN 'dallas_zip_valid' END,
      CASE WHEN coalesce(inspection_score <= 100, false) = false THEN 'dallas_score_le_100' END
    ], lambda x: x IS NOT NULL) AS failed_rules
  FROM ({{_wide_derived}}) d
) q WHERE len(failed_rules) > 0
