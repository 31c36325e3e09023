SELECT has_critical_flag_original AS supplied, has_critical_any AS derived, CAST(count(*) AS BIGINT) AS rows
FROM ({{clean_wide_silver}}) ws GROUP BY ALL
