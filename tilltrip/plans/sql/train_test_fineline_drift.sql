SELECT *, (train_share - test_share) * ln(train_share / test_share) AS drift
FROM (
    SELECT
        code AS fineline,
        count(DISTINCT visit_id) FILTER (source = 'train') AS train_visits,
        count(DISTINCT visit_id) FILTER (source = 'test') AS test_visits,
        (train_visits + 1) / (SELECT count(DISTINCT visit_id) + 2 FROM train_scans) AS train_share,
        (test_visits + 1) / (SELECT count(DISTINCT visit_id) + 2 FROM test_scans) AS test_share
    FROM clean_lines
    GROUP BY code
)
