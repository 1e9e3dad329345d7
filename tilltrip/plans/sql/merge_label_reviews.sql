WITH deciding AS (
    SELECT visit_id, review_id, trip_type AS reviewed_type
    FROM label_reviews
    WHERE visit_id IN (SELECT visit_id FROM raw_lines)
    QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT
    visit_id,
    CASE WHEN review_id IS NULL THEN label ELSE reviewed_type END AS trip_type,
    label AS original_type,
    review_id
FROM labelled_visits
FULL JOIN deciding USING (visit_id)
WHERE trip_type IS NOT NULL
