WITH v AS ({{_visits}}),
o AS (
  SELECT *, CASE WHEN lag(inspection_date) OVER w IS NULL
                   OR inspection_date - lag(inspection_date) OVER w > 30 THEN 1 ELSE 0 END AS new_ep
  FROM v WINDOW w AS (PARTITION BY license ORDER BY inspection_date, inspection_id)
),
e AS (
  SELECT *, sum(new_ep) OVER (PARTITION BY license ORDER BY inspection_date, inspection_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM o
)
SELECT license, CAST(ep AS INTEGER) AS episode_number, min(inspection_date) AS episode_start,
  max(inspection_date) AS episode_end, CAST(count(*) AS BIGINT) AS visits,
  CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed_visits
FROM e GROUP BY license, ep
