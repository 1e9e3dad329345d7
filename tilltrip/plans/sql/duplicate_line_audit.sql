SELECT *, lines_before - lines_after AS dropped
FROM (
    SELECT
        (SELECT count(*) FROM train_scans) AS lines_before,
        (SELECT count(*) FROM clean_train) AS lines_after
)
