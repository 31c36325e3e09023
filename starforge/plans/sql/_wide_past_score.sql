SELECT * FROM ({{_wide_derived}}) d
WHERE NOT (inspection_score >= 90 AND violation_count > 3)
