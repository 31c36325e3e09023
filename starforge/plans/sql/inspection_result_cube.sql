WITH s AS (
  SELECT year(inspection_date) AS y, risk, inspection_id, violation_score_chicago = 70 AS failing,
    CASE WHEN contains(inspection_type, 'Complaint') THEN 'Complaint' WHEN contains(inspection_type, 'Canvass') THEN 'Canvass'
      WHEN contains(inspection_type, 'License') THEN 'License' ELSE 'Other' END AS c
  FROM ({{clean_long_silver}}) ls
)
SELECT concat_ws(',', CASE WHEN grouping(y) = 0 THEN 'year' END, CASE WHEN grouping(c) = 0 THEN 'inspection_category' END,
    CASE WHEN grouping(risk) = 0 THEN 'risk_category' END) AS grouped_by,
  CAST(y AS INTEGER) AS year, c AS inspection_category, risk AS risk_category,
  count(DISTINCT inspection_id) AS inspections, count(DISTINCT inspection_id) FILTER (failing) AS failed,
  count(DISTINCT inspection_id) FILTER (failing) / count(DISTINCT inspection_id) AS fail_rate
FROM s GROUP BY CUBE (y, c, risk)
