WITH t AS (
  SELECT DISTINCT
    CASE WHEN inspection_type LIKE '%Complaint%' THEN 'Complaint'
         WHEN inspection_type LIKE '%Canvass%' THEN 'Canvass'
         WHEN inspection_type LIKE '%License%' THEN 'License' ELSE 'Other' END AS inspection_category,
    CASE WHEN regexp_matches(violation_description, '(?i)critical|priority') THEN 'Critical'
         WHEN regexp_matches(violation_description, '(?i)serious') THEN 'Serious' ELSE 'Minor' END AS severity_level,
    inspection_id, violation_code, violation_description
  FROM ({{clean_long_silver}}) ls WHERE violation_code IS NOT NULL
)
SELECT inspection_category, severity_level, CAST(count(*) AS BIGINT) AS citations FROM t GROUP BY ALL
