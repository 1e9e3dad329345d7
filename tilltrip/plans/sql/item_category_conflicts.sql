SELECT
    item_id,
    (count(*) OVER item)::INT AS category_count,
    (sum(lines) OVER item)::BIGINT AS line_count,
    department AS main_department,
    fineline AS main_fineline,
    lines AS main_lines
FROM (
    SELECT item_id, department, fineline, count(*) AS lines
    FROM raw_lines
    WHERE item_id IS NOT NULL AND department IS NOT NULL AND fineline IS NOT NULL
    GROUP BY ALL
)
WINDOW item AS (PARTITION BY item_id)
QUALIFY category_count > 1 AND rank() OVER (item ORDER BY lines DESC, department, fineline) = 1
