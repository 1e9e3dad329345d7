SELECT * REPLACE (CASE WHEN quantity < 0 THEN 0 ELSE quantity END AS quantity) FROM kept_lines
