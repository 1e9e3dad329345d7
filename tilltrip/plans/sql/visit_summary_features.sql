WITH leaders AS (
    SELECT visit_id, first(department ORDER BY units DESC, department) AS main_department
    FROM (SELECT visit_id, department, sum(bought) AS units FROM clean_lines GROUP BY ALL)
    WHERE department IS NOT NULL AND units > 0
    GROUP BY visit_id
)
SELECT
    visit_id,
    count(*) AS line_count,
    count(DISTINCT item_id) AS item_count,
    count(DISTINCT department) AS department_count,
    count(DISTINCT fineline) AS fineline_count,
    sum(bought)::BIGINT AS bought_units,
    coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS returned_units,
    main_department
FROM clean_lines
LEFT JOIN leaders USING (visit_id)
GROUP BY visit_id, main_department
