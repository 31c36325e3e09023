WITH ws AS ({{clean_wide_silver}}),
f AS ({{wide_fact_inspection}}),
v AS ({{wide_dim_violation}}),
s AS (
  SELECT sha256(coalesce(restaurant_name, 'NA') || '||' || coalesce(street_address, 'NA') || '||' ||
                coalesce(zip, 'NA')) AS rk,
         CAST(year(inspection_date) AS INTEGER) AS y, CAST(month(inspection_date) AS INTEGER) AS m,
         unnest([violation_desc_1, violation_desc_2, violation_desc_3, violation_desc_4, violation_desc_5, violation_desc_6, violation_desc_7, violation_desc_8, violation_desc_9, violation_desc_10, violation_desc_11, violation_desc_12, violation_desc_13, violation_desc_14, violation_desc_15, violation_desc_16, violation_desc_17, violation_desc_18, violation_desc_19, violation_desc_20, violation_desc_21, violation_desc_22, violation_desc_23, violation_desc_24, violation_desc_25]) AS txt
  FROM ws
)
SELECT sha256(f.inspection_fact_key || '||' || v.violation_key) AS inspection_violation_key,
       f.inspection_fact_key, v.violation_key, v.violation_desc
FROM s
JOIN f ON f.restaurant_key = s.rk AND f.inspection_year = s.y AND f.inspection_month = s.m
JOIN v ON v.violation_desc = s.txt
