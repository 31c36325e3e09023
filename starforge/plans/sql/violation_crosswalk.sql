WITH s AS (
  SELECT violation_desc, list_distinct(regexp_extract_all(lower(violation_desc), '[\p{L}\p{Nd}]+')) AS words
  FROM ({{wide_dim_violation}}) d
), t AS (
  SELECT DISTINCT violation_code, violation_description,
    list_distinct(regexp_extract_all(lower(violation_description), '[\p{L}\p{Nd}]+')) AS words
  FROM ({{clean_long_silver}}) ls WHERE violation_code IS NOT NULL AND violation_description IS NOT NULL
), pairs AS (
  SELECT violation_desc, violation_code, violation_description, len(list_intersect(s.words, t.words)) AS n,
    n / (len(s.words) + len(t.words) - n) AS similarity
  FROM s, t WHERE list_has_any(s.words, t.words)
), best AS (
  SELECT * FROM pairs
  QUALIFY row_number() OVER (PARTITION BY violation_desc
    ORDER BY similarity DESC, violation_code, violation_description) = 1
)
SELECT violation_desc, violation_code, violation_description, coalesce(similarity, 0) AS similarity
FROM s LEFT JOIN best USING (violation_desc)
