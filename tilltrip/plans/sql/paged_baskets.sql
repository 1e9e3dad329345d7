SELECT
    visit_id,
    page,
    count(*) AS line_count,
    list(
        struct_pack(line_no, trip_type, weekday, item_id, quantity, department, fineline)
        ORDER BY line_no
    ) AS basket
FROM (
    SELECT *, (row_number() OVER (PARTITION BY visit_id ORDER BY line_no) - 1) // 1000 AS page
    FROM train_scans
)
GROUP BY visit_id, page
