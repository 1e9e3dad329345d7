WITH flagged AS (
    SELECT source, unnest([
        CASE WHEN trip_type IS NULL THEN 'null_trip_type' END,
        CASE WHEN weekday IS NULL THEN 'null_weekday' END,
        CASE WHEN item_id IS NULL THEN 'null_item_id' END,
        CASE WHEN quantity IS NULL THEN 'null_quantity' END,
        CASE WHEN department IS NULL THEN 'null_department' END,
        CASE WHEN fineline IS NULL THEN 'null_fineline' END,
        CASE WHEN weekday NOT IN (FROM day_names) THEN 'unknown_weekday' END,
        CASE WHEN quantity < 0 THEN 'return' END,
        CASE WHEN quantity = 0 THEN 'zero_quantity' END,
        CASE WHEN line_no > min(line_no) OVER equal_lines THEN 'repeat' END
    ]) AS finding
    FROM raw_lines
    WINDOW equal_lines AS (
        PARTITION BY source, trip_type, visit_id, weekday, item_id, quantity, department, fineline
    )
),
findings AS (
    SELECT source, unnest([
        'null_trip_type', 'null_weekday', 'null_item_id', 'null_quantity', 'null_department',
        'null_fineline', 'unknown_weekday', 'return', 'zero_quantity', 'repeat'
    ]) AS finding
    FROM (VALUES ('train'), ('test')) AS sources (source)
)
SELECT source, finding, coalesce(hits, 0) AS line_count, line_count / lines AS share
FROM findings
LEFT JOIN (SELECT *, count(*) AS hits FROM flagged GROUP BY source, finding) USING (source, finding)
LEFT JOIN (SELECT source, count(*) AS lines FROM raw_lines GROUP BY source) USING (source)
WHERE (source, finding) <> ('test', 'null_trip_type')
