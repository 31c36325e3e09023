WITH lc AS (SELECT COLUMNS(*)::VARCHAR FROM insp_long),
wc AS (SELECT COLUMNS(*)::VARCHAR FROM insp_wide),
u AS (
  SELECT 'insp_long' AS table_name, column_name, v
  FROM lc UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'insp_wide', column_name, v
  FROM wc UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(v) AS BIGINT) AS nulls,
  (count(*) - count(v)) / count(*) AS null_fraction, CAST(count(DISTINCT v) AS BIGINT) AS distinct_values
FROM u GROUP BY ALL
