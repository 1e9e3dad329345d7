SELECT
    department,
    (rank() OVER (ORDER BY department))::INT AS ordinal,
    list_sort(list_distinct(list(fineline))) AS finelines,
    count(DISTINCT fineline)::INT AS fineline_count,
    bool_or(fineline IS NULL) AS has_missing
FROM train_scans
WHERE department IS NOT NULL
GROUP BY department
