WITH RECURSIVE
uses AS (
    SELECT DISTINCT department, fineline FROM train_scans WHERE department IS NOT NULL
),
reachable AS (
    SELECT department, department AS other FROM uses
    UNION
    SELECT reachable.department, b.department
    FROM reachable
    JOIN uses AS a ON a.department = reachable.other
    JOIN uses AS b ON b.fineline = a.fineline
)
SELECT
    reachable.department,
    min(other) AS group_name,
    count(DISTINCT other)::INT AS group_departments,
    count(DISTINCT fineline)::INT AS group_finelines
FROM reachable
JOIN uses ON uses.department = reachable.other
GROUP BY reachable.department
