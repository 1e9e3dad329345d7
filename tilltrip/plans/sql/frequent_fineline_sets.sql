WITH RECURSIVE
total AS (
    SELECT count(DISTINCT visit_id) FROM raw_lines
),
buys AS (
    SELECT DISTINCT visit_id, fineline FROM raw_lines WHERE quantity > 0 AND fineline IS NOT NULL
),
holders AS (
    SELECT visit_id, [fineline] AS finelines FROM buys
    UNION ALL
    SELECT visit_id, finelines || [fineline]
    FROM holders JOIN buys USING (visit_id)
    WHERE fineline > finelines[-1]
    QUALIFY count(*) OVER (PARTITION BY finelines, fineline) >= greatest(10, (FROM total) / 500)
)
SELECT
    finelines,
    len(finelines)::INT AS set_size,
    count(*) AS visits,
    count(*) / (FROM total) AS support
FROM holders
WHERE len(finelines) > 1
GROUP BY finelines
