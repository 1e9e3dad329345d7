SELECT
    fineline,
    list(department ORDER BY department) AS departments,
    sum(lines)::BIGINT AS line_count,
    first(department ORDER BY lines DESC, department) AS main_department,
    max(lines) / sum(lines) AS main_share
FROM (SELECT department, fineline, count(*) AS lines FROM train_scans GROUP BY ALL)
WHERE department IS NOT NULL AND fineline IS NOT NULL
GROUP BY fineline
HAVING count(*) > 1
