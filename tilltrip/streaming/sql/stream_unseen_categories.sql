SELECT
    kind,
    category,
    count(*) AS scans,
    sum(bought)::BIGINT AS units,
    min(uploaded_at) AS first_uploaded_at
FROM (
    SELECT 'department' AS kind, department AS category, bought, uploaded_at
    FROM feed_scans ANTI JOIN raw_lines USING (department)
    UNION ALL
    SELECT 'fineline', fineline::VARCHAR, bought, uploaded_at
    FROM feed_scans ANTI JOIN raw_lines USING (fineline)
)
WHERE category IS NOT NULL
GROUP BY ALL
