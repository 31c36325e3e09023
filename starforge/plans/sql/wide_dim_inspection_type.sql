SELECT CAST(row_number() OVER (ORDER BY inspection_type NULLS FIRST) AS INTEGER) AS inspection_type_sk,
  inspection_type AS inspection_type_name
FROM (SELECT DISTINCT inspection_type FROM ({{clean_wide_silver}}) s) t
