WITH v AS ({{_visits}}),
y AS (
  SELECT license, CAST(year(inspection_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS inspections,
    CAST(count(*) FILTER (WHERE passed) AS BIGINT) AS passed,
    CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed
  FROM v GROUP BY ALL
),
c AS (
  SELECT license, CAST(year(inspection_date) AS INTEGER) AS year,
    CAST(count(DISTINCT (inspection_id, violation_code)) AS BIGINT) AS citations
  FROM ({{clean_long_silver}}) ls WHERE license IS NOT NULL AND violation_code IS NOT NULL GROUP BY ALL
)
SELECT y.license, y.year, y.inspections, y.passed, y.failed,
  CASE WHEN y.passed + y.failed > 0 THEN y.passed / (y.passed + y.failed) END AS pass_rate,
  CAST(coalesce(c.citations, 0) AS BIGINT) AS citations
FROM y LEFT JOIN c ON c.license = y.license AND c.year = y.year
