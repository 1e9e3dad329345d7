SELECT
    label AS trip_type,
    weekday,
    count(visit_id) AS visits,
    coalesce(sum(visit_units), 0)::BIGINT AS units,
    visits / class_visits AS share
FROM (
    SELECT *, unnest((SELECT list(day_name) || ['unknown'] FROM day_names)) AS weekday
    FROM class_sizes
)
LEFT JOIN (
    SELECT *, coalesce(day_name, 'unknown') AS weekday
    FROM labelled_visits LEFT JOIN day_names ON visit_weekday = day_name
) USING (label, weekday)
GROUP BY label, weekday, class_visits
