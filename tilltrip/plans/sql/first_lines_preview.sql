SELECT * FROM raw_lines QUALIFY row_number() OVER (PARTITION BY source ORDER BY line_no) <= 100
