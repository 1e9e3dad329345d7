WITH accepted AS (
    SELECT * FROM csv_lines
    WHERE reason IS NULL
    QUALIFY NOT is_train OR line_no = min(line_no) OVER (
        PARTITION BY is_train, trip_type, visit_id, weekday, item_id, quantity, department, fineline
    )
),
visits AS (
    SELECT
        first(trip_type ORDER BY coalesce(department, '*NaN*'), line_no)
            FILTER (trip_type IS NOT NULL) AS label,
        sum(quantity) FILTER (quantity > 0 AND department IS NOT NULL) AS units
    FROM accepted
    GROUP BY visit_id
),
uses AS (
    SELECT DISTINCT department, fineline FROM accepted WHERE is_train
),
outputs (output, row_count, total) AS (
    SELECT 'train_features', count(*), sum(units) FROM visits WHERE label IS NOT NULL
    UNION ALL
    SELECT 'test_features', count(*), sum(units) FROM visits WHERE label IS NULL
    UNION ALL
    SELECT 'labels', count(label), sum(label) FROM visits
    UNION ALL
    SELECT 'submission', count(*) - count(label), count(DISTINCT label) FROM visits
    UNION ALL
    SELECT
        'profile',
        count(DISTINCT label) * (SELECT count(DISTINCT department) FROM accepted),
        sum(units)
    FROM visits
    WHERE label IS NOT NULL
    UNION ALL
    SELECT 'overlap', count(DISTINCT (a.department, b.department)), count(*)
    FROM uses AS a
    JOIN uses AS b ON a.fineline = b.fineline AND a.department > b.department
)
SELECT output, row_count, coalesce(total, 0)::BIGINT AS total FROM outputs
