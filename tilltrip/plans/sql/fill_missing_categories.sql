WITH raw AS (
    SELECT 'train' AS source, * FROM train_scans
    UNION ALL BY NAME
    SELECT 'test' AS source, * FROM test_scans
), usual AS (
    SELECT item_id, department, fineline, count(*) AS line_count
    FROM raw
    WHERE department IS NOT NULL AND fineline IS NOT NULL
    GROUP BY ALL
)
SELECT
    source, line_no, trip_type, visit_id, weekday, raw.item_id, quantity,
    coalesce(raw.department, usual.department) AS department,
    coalesce(raw.fineline, usual.fineline) AS fineline,
    CASE
        WHEN raw.department IS NOT NULL AND raw.fineline IS NOT NULL THEN 'complete'
        WHEN usual.item_id IS NULL THEN 'unresolved'
        ELSE 'filled'
    END AS status
FROM raw
LEFT JOIN usual
    ON raw.item_id = usual.item_id
    AND coalesce(raw.department = usual.department, true)
    AND coalesce(raw.fineline = usual.fineline, true)
QUALIFY row_number() OVER (
    PARTITION BY source, line_no ORDER BY line_count DESC, usual.department, usual.fineline
) = 1
