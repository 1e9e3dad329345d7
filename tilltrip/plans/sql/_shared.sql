WITH
raw_lines AS (
    SELECT 'train' AS source, * FROM train_scans
    UNION ALL BY NAME
    SELECT 'test' AS source, * FROM test_scans
),
kept_lines AS (
    SELECT * FROM raw_lines
    QUALIFY source = 'test' OR line_no = min(line_no) OVER (
        PARTITION BY source, trip_type, visit_id, weekday, item_id, quantity, department, fineline
    )
),
-- The kept lines with their bought units and the keys that order a visit's lines.
clean_lines AS (
    SELECT
        *,
        CASE WHEN quantity > 0 THEN quantity ELSE 0 END AS bought,
        coalesce(department, '*NaN*') AS department_key,
        coalesce(fineline, -999) AS code
    FROM kept_lines
),
clean_train AS (
    SELECT * FROM clean_lines WHERE source = 'train'
),
labelled_visits AS (
    SELECT
        visit_id,
        first(trip_type ORDER BY department_key, line_no)
            FILTER (trip_type IS NOT NULL) AS label,
        first(weekday ORDER BY department_key, line_no)
            FILTER (weekday IS NOT NULL) AS visit_weekday,
        sum(bought) AS visit_units
    FROM clean_train
    GROUP BY visit_id
    HAVING count(trip_type) > 0
),
folded_visits AS (
    SELECT *, (ntile(3) OVER (PARTITION BY label ORDER BY visit_id) - 1)::INT AS fold
    FROM labelled_visits
),
class_sizes AS (
    SELECT label, count(*) AS class_visits FROM labelled_visits GROUP BY label
),
all_departments AS (
    SELECT DISTINCT department FROM raw_lines WHERE department IS NOT NULL
),
day_names AS (
    SELECT unnest(
        ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']
    ) AS day_name
),
feed_scans AS (
    SELECT DISTINCT
        *,
        CASE WHEN quantity > 0 THEN quantity ELSE 0 END AS bought,
        coalesce(fineline, -999) AS code
    FROM till_feed
),
csv_records AS (
    SELECT
        *,
        starts_with(file_name, 'train') AS is_train,
        regexp_replace(regexp_replace(raw_line, '^\x{FEFF}', ''), '\r$', '') AS record
    FROM scan_files
    WHERE record <> ''
        AND split_part(record, ',', 1)
            NOT IN ('TripType', 'VisitNumber', '"TripType"', '"VisitNumber"')
),
csv_fields AS (
    SELECT
        *,
        [
            CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS texts,
        [
            CASE WHEN t NOT IN ('', 'NULL', 'NA', 'NaN') THEN t END
            FOR t IN CASE WHEN is_train THEN texts ELSE list_prepend('', texts) END
        ] AS fields
    FROM csv_records
),
-- The delivered lines, typed, with the reason for rejecting them.
csv_lines AS (
    SELECT
        *,
        try_cast(split_part(fields[1], '.', 1) AS INT) AS trip_type,
        try_cast(split_part(fields[2], '.', 1) AS BIGINT) AS visit_id,
        fields[3] AS weekday,
        try_cast(split_part(fields[4], '.', 1) AS BIGINT) AS item_id,
        try_cast(split_part(fields[5], '.', 1) AS BIGINT) AS quantity,
        fields[6] AS department,
        try_cast(split_part(fields[7], '.', 1) AS INT) AS fineline,
        [f FOR f IN list_select(fields, [1, 2, 4, 5, 7]) IF f IS NOT NULL] AS numbers,
        CASE
            WHEN len(fields) <> 7
                OR NOT regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)*')
                THEN 'shape'
            WHEN list_count([trip_type, visit_id, item_id, quantity, fineline]) < len(numbers)
                OR len([f FOR f IN numbers IF NOT regexp_full_match(f, '-?[0-9]+(\.0)?')]) > 0
                THEN 'number'
            WHEN visit_id IS NULL THEN 'visit'
        END AS reason
    FROM csv_fields
)
