WITH buyers AS (
    SELECT code, label, count(DISTINCT visit_id) AS observed
    FROM clean_train JOIN labelled_visits USING (visit_id)
    WHERE bought > 0
    GROUP BY ALL
),
cells AS (
    SELECT
        code,
        class_visits,
        coalesce(observed, 0) AS buying,
        class_visits * sum(observed) OVER one_code / sum(class_visits) OVER one_code AS expected
    FROM (SELECT *, unnest((SELECT list(DISTINCT code) FROM buyers)) AS code FROM class_sizes)
    LEFT JOIN buyers USING (code, label)
    WINDOW one_code AS (PARTITION BY code)
)
SELECT
    code AS fineline,
    sum(buying)::BIGINT AS visits,
    sum(
        (buying - expected) ** 2 / expected
        + coalesce((buying - expected) ** 2 / nullif(class_visits - expected, 0), 0)
    ) AS chi_square
FROM cells
GROUP BY code
