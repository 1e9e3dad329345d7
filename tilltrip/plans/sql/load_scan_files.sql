SELECT
    line_no, CASE WHEN is_train THEN 'train' ELSE 'test' END AS source,
    trip_type, visit_id, weekday, item_id, quantity, department, fineline
FROM csv_lines
WHERE reason IS NULL
