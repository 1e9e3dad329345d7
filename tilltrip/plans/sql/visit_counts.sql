SELECT
    count(DISTINCT visit_id) AS visits,
    count(DISTINCT visit_id) FILTER (source = 'train') AS in_train,
    count(DISTINCT visit_id) FILTER (source = 'test') AS in_test,
    in_train + in_test - visits AS in_both,
    count(DISTINCT visit_id) FILTER (trip_type IS NOT NULL) AS labelled,
    visits - labelled AS unlabelled
FROM raw_lines
