SELECT trip_type, department, count(*) AS line_count, sum(bought)::BIGINT AS units
FROM clean_train
WHERE trip_type IS NOT NULL AND department IS NOT NULL
GROUP BY ALL
