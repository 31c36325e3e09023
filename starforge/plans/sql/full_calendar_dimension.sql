WITH ls AS ({{clean_long_silver}}), ws AS ({{clean_wide_silver}}),
b AS (SELECT min(d) AS lo, max(d) AS hi FROM (SELECT inspection_date AS d FROM ls UNION ALL SELECT inspection_date FROM ws) x),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b),
lc AS (SELECT inspection_date, count(DISTINCT inspection_id) AS n FROM ls GROUP BY 1),
wc AS (SELECT inspection_date, count(*) AS n FROM ws GROUP BY 1)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
  CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
  CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(day(d) AS INTEGER) AS day_of_month,
  CAST(coalesce(lc.n, 0) AS BIGINT) AS long_inspections, CAST(coalesce(wc.n, 0) AS BIGINT) AS wide_inspections
FROM days LEFT JOIN lc ON lc.inspection_date = days.d LEFT JOIN wc ON wc.inspection_date = days.d
