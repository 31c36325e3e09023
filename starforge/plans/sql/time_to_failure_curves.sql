WITH v AS (
  SELECT w.license, w.inspection_id, w.inspection_date, w.risk, w.failed,
    NOT w.failed AND EXISTS (
      SELECT 1 FROM ({{clean_long_silver}}) ls WHERE ls.license = w.license AND ls.inspection_id = w.inspection_id
        AND ls.inspection_date = w.inspection_date AND ls.violation_score_chicago IN (80, 90)) AS good
  FROM ({{visits_with_restaurant_version}}) w
), ends AS (
  SELECT *,
    min(CASE WHEN failed THEN (inspection_date, inspection_id) END) OVER later AS next_fail,
    max(inspection_date) OVER (PARTITION BY license) AS last_date
  FROM v WINDOW later AS (PARTITION BY license ORDER BY inspection_date, inspection_id
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), spells AS (
  SELECT arg_min(struct_pack(r := risk), (inspection_date, inspection_id)).r AS risk,
    coalesce(next_fail[1], any_value(last_date)) - min(inspection_date) AS days, next_fail IS NOT NULL AS ended
  FROM ends WHERE good GROUP BY license, next_fail
), points AS (
  SELECT risk, days, count(*) AS failures FROM spells WHERE ended GROUP BY risk, days
), at_risk AS (
  SELECT p.*, (SELECT count(*) FROM spells s WHERE s.risk IS NOT DISTINCT FROM p.risk AND s.days >= p.days) AS at_risk
  FROM points p
)
SELECT risk, CAST(days AS INTEGER) AS days, at_risk, failures,
  product(1 - failures / at_risk) OVER (PARTITION BY risk ORDER BY days) AS survival
FROM at_risk
