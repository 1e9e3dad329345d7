WITH visits AS (
    SELECT
        visit_id,
        first(trip_type ORDER BY department_key, line_no) FILTER (trip_type IS NOT NULL) AS label,
        first(weekday ORDER BY department_key, source DESC, line_no)
            FILTER (weekday IS NOT NULL) AS visit_weekday
    FROM clean_lines
    GROUP BY visit_id
),
cells AS (
    SELECT visit_id, department, sum(bought)::BIGINT AS units FROM clean_lines GROUP BY ALL
),
matrix AS (
    SELECT visit_id, list(coalesce(units, 0) ORDER BY department) AS department_units
    FROM (
        SELECT visit_id, unnest((SELECT list(department) FROM all_departments)) AS department
        FROM visits
    )
    LEFT JOIN cells USING (visit_id, department)
    GROUP BY visit_id
)
SELECT
    visit_id,
    CASE WHEN label IS NULL THEN 'test' ELSE 'train' END AS split,
    label AS trip_type,
    coalesce(department_units, []) AS department_units,
    (
        SELECT list((day_name IS NOT DISTINCT FROM visit_weekday)::INT ORDER BY day_name)
        FROM day_names
    ) AS weekday_flags
FROM visits
LEFT JOIN matrix USING (visit_id)
