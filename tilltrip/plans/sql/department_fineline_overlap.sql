WITH uses AS (
    SELECT DISTINCT department, fineline FROM train_scans
)
SELECT
    a.department AS department_a,
    b.department AS department_b,
    list(a.fineline ORDER BY a.fineline) AS finelines,
    count(*)::INT AS shared_count
FROM uses AS a
JOIN uses AS b ON a.fineline = b.fineline AND a.department > b.department
GROUP BY ALL
