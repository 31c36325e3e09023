SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN dba_name IS NULL THEN 'dba_name_not_null' END,
      CASE WHEN inspection_date IS NULL THEN 'inspection_date_not_null' END,
      CASE WHEN inspection_type IS NULL THEN 'inspection_type_not_null' END,
      CASE WHEN zip IS NULL THEN 'zip_not_null' END,
      CASE WHEN coalesce(valid_zip = 'Valid', false) = false THEN 'zip_valid_flag' END,
      CASE WHEN results IS NULL THEN 'results_not_null' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM ({{_long_scored}}) s
) q WHERE len(failed_rules) > 0
