SELECT
    department,
    count(*) AS raw_lines,
    coalesce(sum(quantity), 0)::BIGINT AS raw_units,
    count(*) FILTER (NOT kept) AS repeat_lines,
    coalesce(sum(quantity) FILTER (NOT kept), 0)::BIGINT AS repeat_units,
    count(*) FILTER (kept AND quantity < 0) AS return_lines,
    coalesce(-sum(quantity) FILTER (kept AND quantity < 0), 0)::BIGINT AS returned_units,
    coalesce(sum(quantity) FILTER (kept AND quantity > 0), 0)::BIGINT AS clean_units
FROM (SELECT *, line_no IN (SELECT line_no FROM clean_train) AS kept FROM train_scans)
GROUP BY department
