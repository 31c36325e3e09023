SELECT * FROM ({{_wide_past_score}}) p
WHERE restaurant_name IS NOT NULL AND inspection_date IS NOT NULL
  AND inspection_type IS NOT NULL AND zip IS NOT NULL
  AND regexp_matches(zip, '^[0-9]{5}\n?\z') AND inspection_score <= 100
