WITH ls AS ({{clean_long_silver}}),
m AS (SELECT DISTINCT zip, year(inspection_date) * 12 + month(inspection_date) - 1 AS t FROM ls),
r AS (SELECT zip, year(inspection_date) * 12 + month(inspection_date) - 1 AS t, inspection_id,
             violation_score_chicago = 70 AS f FROM ls),
w AS (
  SELECT m.zip, m.t, r.inspection_id, coalesce(bool_or(r.f), false) AS failed
  FROM m JOIN r ON r.zip = m.zip AND r.t BETWEEN m.t - 11 AND m.t GROUP BY ALL
)
SELECT zip, CAST(t // 12 AS INTEGER) AS year, CAST(t % 12 + 1 AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS inspections_12m, CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed_12m,
  count(*) FILTER (WHERE failed) / count(*) AS fail_rate_12m
FROM w GROUP BY zip, t
