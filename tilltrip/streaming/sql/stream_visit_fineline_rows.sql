WITH entries AS (
    SELECT visit_id, list(code ORDER BY code) AS codes, list(total ORDER BY code) AS totals
    FROM (SELECT visit_id, code, sum(bought)::BIGINT AS total FROM feed_scans GROUP BY ALL)
    WHERE total > 0
    GROUP BY visit_id
)
SELECT
    visit_id,
    first(weekday ORDER BY code, scan_id) FILTER (weekday IS NOT NULL) AS weekday,
    coalesce(codes, []) AS finelines,
    coalesce(totals, []) AS units,
    count(*) AS scans,
    max(scanned_at) AS last_scanned_at
FROM feed_scans
LEFT JOIN entries USING (visit_id)
GROUP BY visit_id, codes, totals
