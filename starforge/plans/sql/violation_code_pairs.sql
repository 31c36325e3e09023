WITH c AS (SELECT DISTINCT inspection_id, violation_code AS code FROM ({{clean_long_silver}}) ls WHERE violation_code IS NOT NULL),
n AS (SELECT count(DISTINCT inspection_id) AS n FROM c),
s AS (SELECT code, count(*) AS k FROM c GROUP BY code),
p AS (
  SELECT a.code AS code_a, b.code AS code_b, count(*) AS k
  FROM c a JOIN c b ON a.inspection_id = b.inspection_id AND a.code < b.code GROUP BY ALL
)
SELECT code_a, code_b, p.k AS inspections, p.k / n AS support, p.k / sa.k AS confidence_a_to_b,
  p.k / sb.k AS confidence_b_to_a, (p.k / n) / ((sa.k / n) * (sb.k / n)) AS lift
FROM p JOIN s sa ON sa.code = code_a JOIN s sb ON sb.code = code_b CROSS JOIN n
