WITH uses AS (
    SELECT DISTINCT department, fineline FROM train_scans
),
pairs AS (
    SELECT bool_or(a.fineline = b.fineline) AS by_given_code
    FROM uses AS a
    JOIN uses AS b
        ON coalesce(a.fineline, -999) = coalesce(b.fineline, -999) AND a.department > b.department
    GROUP BY a.department, b.department
)
SELECT *, overlapping_pairs > 0 AS found
FROM (
    SELECT
        match_missing,
        (SELECT count(DISTINCT department) FROM uses) AS departments,
        (SELECT count(*) FROM pairs WHERE match_missing OR by_given_code) AS overlapping_pairs
    FROM (VALUES (false), (true)) AS modes (match_missing)
)
