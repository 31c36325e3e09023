WITH lb AS (SELECT source_file_path, min(source_file_name) AS source_file_name, min(load_dt) AS load_dt,
              count(*) AS raw_rows FROM insp_long GROUP BY 1),
ld AS (SELECT source_file_path, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM insp_long) d GROUP BY 1),
lk AS (SELECT source_file_path, count(*) AS n FROM ({{clean_long_silver}}) x GROUP BY 1),
lr AS (SELECT source_file_path, count(*) AS n FROM ({{quarantine_long_rejects}}) x GROUP BY 1),
wb AS (SELECT source_file_path, min(source_file_name) AS source_file_name, min(load_dt) AS load_dt,
              count(*) AS raw_rows FROM insp_wide GROUP BY 1),
wd AS (SELECT source_file_path, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM insp_wide) d GROUP BY 1),
wk AS (SELECT source_file_path, count(*) AS n FROM ({{clean_wide_silver}}) x GROUP BY 1),
wr AS (SELECT source_file_path, count(*) AS n FROM ({{quarantine_wide_rejects}}) x GROUP BY 1)
SELECT 'long' AS feed, lb.source_file_path, lb.source_file_name, lb.load_dt, CAST(lb.raw_rows AS BIGINT) AS raw_rows,
  CAST(ld.distinct_rows AS BIGINT) AS distinct_rows, CAST(lb.raw_rows - ld.distinct_rows AS BIGINT) AS repeat_rows,
  CAST(coalesce(lk.n, 0) AS BIGINT) AS kept_rows, CAST(coalesce(lr.n, 0) AS BIGINT) AS rejected_rows
FROM lb JOIN ld USING (source_file_path) LEFT JOIN lk USING (source_file_path) LEFT JOIN lr USING (source_file_path)
UNION ALL
SELECT 'wide', wb.source_file_path, wb.source_file_name, wb.load_dt, wb.raw_rows, wd.distinct_rows,
  wb.raw_rows - wd.distinct_rows, coalesce(wk.n, 0), coalesce(wr.n, 0)
FROM wb JOIN wd USING (source_file_path) LEFT JOIN wk USING (source_file_path) LEFT JOIN wr USING (source_file_path)
