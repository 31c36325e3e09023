SELECT * FROM (
  SELECT restaurant_name, street_address, zip, inspection_date, inspection_type, inspection_score,
    CAST(unnest(range(1, 26)) AS INTEGER) AS slot, unnest([violation_desc_1, violation_desc_2, violation_desc_3, violation_desc_4, violation_desc_5, violation_desc_6, violation_desc_7, violation_desc_8, violation_desc_9, violation_desc_10, violation_desc_11, violation_desc_12, violation_desc_13, violation_desc_14, violation_desc_15, violation_desc_16, violation_desc_17, violation_desc_18, violation_desc_19, violation_desc_20, violation_desc_21, violation_desc_22, violation_desc_23, violation_desc_24, violation_desc_25]) AS violation_desc
  FROM ({{clean_wide_silver}}) ws
) u WHERE violation_desc IS NOT NULL
