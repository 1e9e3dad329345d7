SELECT
    label AS trip_type,
    (rank() OVER (ORDER BY label) - 1)::INT AS class_index,
    'TripType_' || label AS column_name,
    class_visits AS visits,
    class_visits / sum(class_visits) OVER () AS share
FROM class_sizes
