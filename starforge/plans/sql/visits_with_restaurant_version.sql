SELECT v.license, v.inspection_id, v.inspection_date, h.version, h.dba_name, h.facility_name, h.risk, h.address, h.zip,
  v.failed
FROM ({{_visits}}) v
JOIN ({{restaurant_history_scd2}}) h ON h.license = v.license AND h.valid_from <= v.inspection_date
  AND (h.valid_to IS NULL OR v.inspection_date < h.valid_to)
