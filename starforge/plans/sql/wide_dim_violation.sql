SELECT DISTINCT sha256(violation_desc) AS violation_key, violation_desc
FROM ({{_wide_slot_texts}}) t
