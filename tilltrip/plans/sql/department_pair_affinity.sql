WITH buys AS (
    SELECT *, count(*) OVER (PARTITION BY department) AS buyers
    FROM (SELECT DISTINCT visit_id, department FROM raw_lines WHERE quantity > 0)
)
SELECT
    a.department AS department_a,
    b.department AS department_b,
    count(*) AS visits_both,
    a.buyers AS visits_a,
    b.buyers AS visits_b,
    count(*) * (SELECT count(DISTINCT visit_id) FROM raw_lines) / (a.buyers * b.buyers) AS lift
FROM buys AS a
JOIN buys AS b ON a.visit_id = b.visit_id AND a.department > b.department
GROUP BY a.department, b.department, a.buyers, b.buyers
