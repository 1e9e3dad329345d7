WITH pairs AS (
    SELECT department, code, (rank() OVER (ORDER BY department, code) - 1)::INT AS feature
    FROM (SELECT DISTINCT department, code FROM clean_lines WHERE department IS NOT NULL)
),
entries AS (
    SELECT visit_id, list(feature ORDER BY feature) AS features, list(n ORDER BY feature) AS totals
    FROM (
        SELECT visit_id, feature, sum(bought)::BIGINT AS n
        FROM clean_lines JOIN pairs USING (department, code)
        GROUP BY ALL
    )
    WHERE n > 0
    GROUP BY visit_id
)
SELECT
    visit_id,
    label AS trip_type,
    (SELECT count(*) FROM pairs)::INT AS feature_count,
    coalesce(features, []) AS indices,
    coalesce(totals, []) AS units
FROM (SELECT DISTINCT visit_id FROM raw_lines)
LEFT JOIN labelled_visits USING (visit_id)
LEFT JOIN entries USING (visit_id)
