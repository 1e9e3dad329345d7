WITH RECURSIVE
total AS (
    SELECT count(*) FROM labelled_visits
),
buys AS (
    SELECT DISTINCT visit_id, department
    FROM train_scans
    WHERE quantity > 0 AND department IS NOT NULL
),
-- The visits that match each set, for each class in which the set is frequent. A set that
-- qualifies is not extended, as no larger one could be minimal.
holders AS (
    SELECT
        visit_id,
        label,
        unnest((SELECT list(label) FROM class_sizes)) AS target,
        []::VARCHAR[] AS departments,
        1::BIGINT AS set_visits,
        0::BIGINT AS rule_visits
    FROM labelled_visits
    UNION ALL
    SELECT
        visit_id,
        label,
        target,
        departments || [department],
        count(*) OVER one_rule,
        count(*) FILTER (label = target) OVER one_rule AS in_target
    FROM holders JOIN buys USING (visit_id)
    WHERE 2 * rule_visits < set_visits AND coalesce(department > departments[-1], true)
    WINDOW one_rule AS (PARTITION BY target, departments, department)
    QUALIFY in_target >= greatest(10, (FROM total) / 200)
),
qualifying AS (
    SELECT DISTINCT departments, target AS trip_type, set_visits, rule_visits
    FROM holders
    WHERE 2 * rule_visits >= set_visits
)
SELECT
    candidate.*,
    rule_visits / set_visits AS confidence,
    confidence * (FROM total) / class_visits AS lift
FROM qualifying AS candidate
JOIN class_sizes ON label = trip_type
WHERE NOT EXISTS (
    FROM qualifying AS smaller
    WHERE smaller.trip_type = candidate.trip_type
        AND len(smaller.departments) < len(candidate.departments)
        AND list_has_all(candidate.departments, smaller.departments)
)
