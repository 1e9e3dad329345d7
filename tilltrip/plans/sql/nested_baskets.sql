SELECT
    visit_id,
    count(*) AS line_count,
    list(
        struct_pack(line_no, trip_type, weekday, item_id, quantity, department, fineline)
        ORDER BY line_no
    ) AS basket
FROM train_scans
GROUP BY visit_id
