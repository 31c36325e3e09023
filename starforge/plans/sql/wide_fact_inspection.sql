WITH ws AS ({{clean_wide_silver}}),
r AS ({{wide_dim_restaurant}}),
d AS ({{wide_dim_date}}),
t AS ({{wide_dim_inspection_type}})
SELECT sha256(r.restaurant_key || '|' || CAST(d.date_key AS VARCHAR) || '|' || coalesce(ws.inspection_type, 'NA')) AS inspection_fact_key,
  r.restaurant_key, d.date_key, ws.inspection_year, ws.inspection_month, t.inspection_type_sk,
  ws.inspection_score, ws.violation_count, ws.has_critical_any,
  ws.filename AS source_file_name, ws.load_dt AS load_timestamp
FROM ws
JOIN r ON ws.restaurant_name = r.restaurant_name AND ws.street_address = r.street_address AND ws.zip = r.zip
JOIN d ON ws.inspection_date = d.full_date
JOIN t ON ws.inspection_type = t.inspection_type_name
