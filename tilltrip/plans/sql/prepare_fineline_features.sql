WITH visits AS (
    SELECT
        visit_id,
        first(trip_type ORDER BY code, line_no) FILTER (trip_type IS NOT NULL) AS label,
        first(weekday ORDER BY code, source DESC, line_no)
            FILTER (weekday IS NOT NULL) AS visit_weekday
    FROM clean_lines
    GROUP BY visit_id
),
entries AS (
    SELECT visit_id, list(code ORDER BY code) AS codes, list(total ORDER BY code) AS totals
    FROM (SELECT visit_id, code, sum(bought)::BIGINT AS total FROM clean_lines GROUP BY ALL)
    WHERE total > 0
    GROUP BY visit_id
)
SELECT
    visit_id,
    CASE WHEN label IS NULL THEN 'test' ELSE 'train' END AS split,
    label AS trip_type,
    coalesce(codes, []) AS finelines,
    coalesce(totals, []) AS units,
    (
        SELECT list((day_name IS NOT DISTINCT FROM visit_weekday)::INT ORDER BY day_name)
        FROM day_names
    ) AS weekday_flags
FROM visits
LEFT JOIN entries USING (visit_id)
