SELECT
    label AS trip_type,
    department,
    visits,
    visits / class_visits AS reach,
    reach * (SELECT count(*) FROM labelled_visits)
        / sum(visits) OVER (PARTITION BY department) AS lift
FROM (
    SELECT label, department, count(DISTINCT visit_id) AS visits
    FROM clean_train JOIN labelled_visits USING (visit_id)
    WHERE department IS NOT NULL AND bought > 0
    GROUP BY ALL
)
JOIN class_sizes USING (label)
