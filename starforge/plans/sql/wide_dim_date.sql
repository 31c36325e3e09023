SELECT DISTINCT
  CAST(strftime(inspection_date, '%Y%m%d') AS INTEGER) AS date_key,
  CAST(inspection_date AS DATE) AS full_date,
  CAST(year(inspection_date) AS INTEGER) AS year,
  CAST(month(inspection_date) AS INTEGER) AS month,
  monthname(inspection_date) AS month_name,
  CAST(quarter(inspection_date) AS INTEGER) AS quarter,
  CAST(weekofyear(inspection_date) AS INTEGER) AS week_of_year,
  CAST(day(inspection_date) AS INTEGER) AS day_of_month
FROM ({{clean_wide_silver}}) s
