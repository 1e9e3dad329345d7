SELECT * REPLACE (
    CASE WHEN visit_id <> 25 THEN trip_type END AS trip_type,
    CASE WHEN NOT (visit_id = 26 AND line_no = 76) THEN fineline END AS fineline,
    CASE WHEN NOT (visit_id = 26 AND line_no = 77) THEN department END AS department
)
FROM train_scans
WHERE visit_id IN (25, 26, 28)
