SELECT *,
  CAST(CAST(violation_desc_1 IS NOT NULL AS INTEGER) + CAST(violation_desc_2 IS NOT NULL AS INTEGER) + CAST(violation_desc_3 IS NOT NULL AS INTEGER) + CAST(violation_desc_4 IS NOT NULL AS INTEGER) + CAST(violation_desc_5 IS NOT NULL AS INTEGER) + CAST(violation_desc_6 IS NOT NULL AS INTEGER) + CAST(violation_desc_7 IS NOT NULL AS INTEGER) + CAST(violation_desc_8 IS NOT NULL AS INTEGER) + CAST(violation_desc_9 IS NOT NULL AS INTEGER) + CAST(violation_desc_10 IS NOT NULL AS INTEGER) + CAST(violation_desc_11 IS NOT NULL AS INTEGER) + CAST(violation_desc_12 IS NOT NULL AS INTEGER) + CAST(violation_desc_13 IS NOT NULL AS INTEGER) + CAST(violation_desc_14 IS NOT NULL AS INTEGER) + CAST(violation_desc_15 IS NOT NULL AS INTEGER) + CAST(violation_desc_16 IS NOT NULL AS INTEGER) + CAST(violation_desc_17 IS NOT NULL AS INTEGER) + CAST(violation_desc_18 IS NOT NULL AS INTEGER) + CAST(violation_desc_19 IS NOT NULL AS INTEGER) + CAST(violation_desc_20 IS NOT NULL AS INTEGER) + CAST(violation_desc_21 IS NOT NULL AS INTEGER) + CAST(violation_desc_22 IS NOT NULL AS INTEGER) + CAST(violation_desc_23 IS NOT NULL AS INTEGER) + CAST(violation_desc_24 IS NOT NULL AS INTEGER) + CAST(violation_desc_25 IS NOT NULL AS INTEGER) AS INTEGER) AS violation_count,
  (regexp_matches(violation_desc_1, '(?i)urgent|critical') OR regexp_matches(violation_desc_2, '(?i)urgent|critical') OR regexp_matches(violation_desc_3, '(?i)urgent|critical') OR regexp_matches(violation_desc_4, '(?i)urgent|critical') OR regexp_matches(violation_desc_5, '(?i)urgent|critical') OR regexp_matches(violation_desc_6, '(?i)urgent|critical') OR regexp_matches(violation_desc_7, '(?i)urgent|critical') OR regexp_matches(violation_desc_8, '(?i)urgent|critical') OR regexp_matches(violation_desc_9, '(?i)urgent|critical') OR regexp_matches(violation_desc_10, '(?i)urgent|critical') OR regexp_matches(violation_desc_11, '(?i)urgent|critical') OR regexp_matches(violation_desc_12, '(?i)urgent|critical') OR regexp_matches(violation_desc_13, '(?i)urgent|critical') OR regexp_matches(violation_desc_14, '(?i)urgent|critical') OR regexp_matches(violation_desc_15, '(?i)urgent|critical') OR regexp_matches(violation_desc_16, '(?i)urgent|critical') OR regexp_matches(violation_desc_17, '(?i)urgent|critical') OR regexp_matches(violation_desc_18, '(?i)urgent|critical') OR regexp_matches(violation_desc_19, '(?i)urgent|critical') OR regexp_matches(violation_desc_20, '(?i)urgent|critical') OR regexp_matches(violation_desc_21, '(?i)urgent|critical') OR regexp_matches(violation_desc_22, '(?i)urgent|critical') OR regexp_matches(violation_desc_23, '(?i)urgent|critical') OR regexp_matches(violation_desc_24, '(?i)urgent|critical') OR regexp_matches(violation_desc_25, '(?i)urgent|critical')) AS has_critical_any
FROM (
  SELECT DISTINCT
    restaurant_name, street_number, street_name, street_direction, street_type, street_unit,
    street_address, zip_code AS zip, inspection_date, inspection_type, inspection_score,
    inspection_year, inspection_month,
    violation_description_1 AS violation_desc_1,
    violation_description_2 AS violation_desc_2,
    violation_description_3 AS violation_desc_3,
    violation_description_4 AS violation_desc_4,
    violation_description_5 AS violation_desc_5,
    violation_description_6 AS violation_desc_6,
    violation_description_7 AS violation_desc_7,
    violation_description_8 AS violation_desc_8,
    violation_description_9 AS violation_desc_9,
    violation_description_10 AS violation_desc_10,
    violation_description_11 AS violation_desc_11,
    violation_description_12 AS violation_desc_12,
    violation_description_13 AS violation_desc_13,
    violation_description_14 AS violation_desc_14,
    violation_description_15 AS violation_desc_15,
    violation_description_16 AS violation_desc_16,
    violation_description_17 AS violation_desc_17,
    violation_description_18 AS violation_desc_18,
    violation_description_19 AS violation_desc_19,
    violation_description_20 AS violation_desc_20,
    violation_description_21 AS violation_desc_21,
    violation_description_22 AS violation_desc_22,
    violation_description_23 AS violation_desc_23,
    violation_description_24 AS violation_desc_24,
    violation_description_25 AS violation_desc_25,
    lat_long_location, has_critical AS has_critical_flag_original, latitude, longitude, filename,
    load_dt, source_file_path, source_file_name
  FROM insp_wide
) base
