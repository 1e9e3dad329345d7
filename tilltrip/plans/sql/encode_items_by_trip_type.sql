WITH visits AS (
    SELECT visit_id, label AS trip_type, fold, coalesce(fold, -1) AS side
    FROM (SELECT DISTINCT visit_id FROM raw_lines) LEFT JOIN folded_visits USING (visit_id)
), bought AS (
    SELECT DISTINCT visit_id, trip_type, side, item_id
    FROM (SELECT visit_id, item_id FROM raw_lines WHERE quantity > 0 AND item_id IS NOT NULL)
    JOIN visits USING (visit_id)
), priors AS (
    SELECT side, label, coalesce(
        (SELECT avg((peer.label = c.label)::INT) FROM folded_visits peer WHERE fold <> side), 0
    ) AS prior
    FROM (SELECT DISTINCT side FROM visits), class_sizes c
), buyers AS (
    SELECT item_id, own.side, peer.trip_type AS label, count(*) AS n
    FROM (SELECT DISTINCT item_id, side FROM bought) own JOIN bought peer USING (item_id)
    WHERE peer.side NOT IN (own.side, -1)
    GROUP BY ALL
), items AS (
    SELECT visit_id, side, item_id, peers
    FROM visits
    LEFT JOIN bought USING (visit_id, side)
    LEFT JOIN (SELECT item_id, side, sum(n) AS peers FROM buyers GROUP BY ALL) USING (item_id, side)
), shares AS (
    SELECT visit_id, label, avg((coalesce(n, 0) + prior) / (coalesce(peers, 0) + 1)) AS share
    FROM items JOIN priors USING (side) LEFT JOIN buyers USING (item_id, side, label)
    GROUP BY ALL
)
SELECT visit_id, trip_type, fold, items, known_items, coalesce(by_class, []) AS class_shares
FROM visits
JOIN (
    SELECT visit_id, count(item_id) AS items, count(peers) AS known_items FROM items GROUP BY ALL
) USING (visit_id)
LEFT JOIN (
    SELECT visit_id, list(share ORDER BY label) AS by_class FROM shares GROUP BY ALL
) USING (visit_id)
