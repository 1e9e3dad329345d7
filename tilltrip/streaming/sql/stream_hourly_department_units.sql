SELECT
    date_trunc('hour', coalesce(scanned_at, uploaded_at) AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'
        AS hour_start,
    department,
    count(*) AS scans,
    sum(bought)::BIGINT AS bought_units,
    coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS returned_units
FROM feed_scans
WHERE department IS NOT NULL
GROUP BY ALL
