SELECT
    visit_id,
    code AS fineline,
    sum(bought)::BIGINT AS units,
    first(trip_type ORDER BY line_no) FILTER (trip_type IS NOT NULL) AS trip_type,
    first(weekday ORDER BY source DESC, line_no) FILTER (weekday IS NOT NULL) AS weekday
FROM clean_lines
GROUP BY visit_id, code
