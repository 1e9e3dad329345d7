SELECT
    visit_id,
    list_sort(list_distinct(list(trip_type))) AS trip_types,
    list_sort(list_distinct(list(weekday))) AS weekdays,
    count(*) FILTER (source = 'train') AS train_lines,
    count(*) FILTER (source = 'test') AS test_lines
FROM raw_lines
GROUP BY visit_id
HAVING greatest(count(DISTINCT trip_type), count(DISTINCT weekday), count(DISTINCT source)) > 1
