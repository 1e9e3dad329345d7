SELECT
    label AS trip_type,
    (rank() OVER (PARTITION BY label ORDER BY units DESC, department, code))::INT AS ordinal,
    department,
    code AS fineline,
    units,
    units / sum(units) OVER (PARTITION BY label) AS share
FROM (
    SELECT label, department, code, sum(bought)::BIGINT AS units
    FROM clean_train JOIN labelled_visits USING (visit_id)
    GROUP BY ALL
)
WHERE department IS NOT NULL AND units > 0
QUALIFY ordinal <= 20
