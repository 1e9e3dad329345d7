WITH features AS (
    SELECT
        'department' AS feature_set, 'department' AS kind, 0 AS code,
        '_' || department AS column_name, source
    FROM raw_lines
    WHERE department IS NOT NULL
    UNION
    SELECT 'fineline', 'fineline', code, code::VARCHAR, source FROM clean_lines
    UNION
    SELECT unnest(['department', 'fineline']), 'weekday', 0, '_' || day_name, source
    FROM day_names LEFT JOIN raw_lines ON weekday = day_name
)
SELECT
    feature_set,
    (rank() OVER (PARTITION BY feature_set ORDER BY kind, code, column_name) - 1)::INT
        AS feature_index,
    kind,
    column_name,
    count(*) FILTER (source = 'train') > 0 AS in_train,
    count(*) FILTER (source = 'test') > 0 AS in_test
FROM features
GROUP BY feature_set, kind, code, column_name
