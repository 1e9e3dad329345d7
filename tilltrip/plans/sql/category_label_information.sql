WITH observations AS (
    SELECT
        trip_type,
        unnest(['department', 'fineline', 'department_fineline', 'item']) AS category,
        unnest([department, NULL, department, NULL]) AS text_value,
        unnest([NULL, fineline, fineline, item_id]) AS number_value
    FROM clean_train
    WHERE trip_type IS NOT NULL
),
cells AS (
    SELECT
        category, text_value, number_value,
        count(*) AS n,
        sum(count(*)) OVER (PARTITION BY category, text_value, number_value) AS n_value,
        sum(count(*)) OVER (PARTITION BY category, trip_type) AS n_label,
        sum(count(*)) OVER (PARTITION BY category) AS n_all
    FROM observations
    GROUP BY category, text_value, number_value, trip_type
)
SELECT
    category,
    count(DISTINCT (text_value, number_value)) FILTER (n > 0) AS value_count,
    coalesce(sum(n / n_all * ln(n * n_all / (n_value * n_label))), 0) AS mutual_information,
    coalesce(sum(n / n_all * ln(n_all / n_label)), 0) AS label_entropy
FROM (SELECT unnest(['department', 'fineline', 'department_fineline', 'item']) AS category)
LEFT JOIN cells USING (category)
GROUP BY category
