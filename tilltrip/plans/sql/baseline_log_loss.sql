WITH chances AS (
    SELECT
        fold,
        1 / (SELECT count(*) FROM class_sizes) AS uniform,
        (count(*) OVER (PARTITION BY label) - count(*) OVER (PARTITION BY label, fold))
            / nullif(count(*) OVER () - count(*) OVER (PARTITION BY fold), 0) AS class_shares,
        (
            count(*) OVER (PARTITION BY visit_weekday, label)
            - count(*) OVER (PARTITION BY visit_weekday, label, fold)
        ) / nullif(
            count(*) OVER (PARTITION BY visit_weekday)
            - count(*) OVER (PARTITION BY visit_weekday, fold),
            0
        ) AS weekday_shares
    FROM folded_visits
)
SELECT baseline, fold, count(*) AS visits, avg(-ln(greatest(chance, 1e-15))) AS log_loss
FROM chances UNPIVOT INCLUDE NULLS (chance FOR baseline IN (uniform, class_shares, weekday_shares))
GROUP BY baseline, fold
