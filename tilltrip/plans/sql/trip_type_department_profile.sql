SELECT
    label AS trip_type,
    department,
    (rank() OVER (PARTITION BY label ORDER BY department))::INT AS ordinal,
    coalesce(total, 0)::BIGINT AS units
FROM (
    SELECT label, unnest((SELECT list(department) FROM all_departments)) AS department
    FROM class_sizes
)
LEFT JOIN (
    SELECT label, department, sum(bought) AS total
    FROM clean_lines JOIN labelled_visits USING (visit_id)
    GROUP BY ALL
) USING (label, department)
