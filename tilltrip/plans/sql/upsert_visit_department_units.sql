SELECT visit_id, department, count(*) AS line_count, sum(bought)::BIGINT AS units
FROM (
    SELECT visit_id, department, bought FROM clean_lines
    UNION ALL
    SELECT visit_id, department, bought FROM feed_scans
)
WHERE department IS NOT NULL
GROUP BY ALL
