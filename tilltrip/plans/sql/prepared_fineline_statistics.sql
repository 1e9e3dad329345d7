WITH splits AS (
    SELECT visit_id, CASE WHEN count(trip_type) > 0 THEN 'train' ELSE 'test' END AS split
    FROM clean_lines
    GROUP BY visit_id
),
cells AS (
    SELECT split, visit_id, code, sum(bought) AS units
    FROM clean_lines JOIN splits USING (visit_id)
    GROUP BY ALL
),
matrix_columns AS (
    SELECT split, visits, unnest((SELECT list(DISTINCT code) FROM clean_lines)) AS code
    FROM (SELECT split, count(*) AS visits FROM splits GROUP BY split)
)
SELECT
    split,
    code AS fineline,
    visits,
    count(*) FILTER (units > 0) AS nonzero_visits,
    coalesce(sum(units), 0)::BIGINT AS total_units,
    coalesce(max(units), 0)::BIGINT AS max_units,
    total_units / visits AS mean_units,
    coalesce(visits * sum(units * units) - sum(units) * sum(units), 0) / visits ** 2 AS variance
FROM matrix_columns
LEFT JOIN cells USING (split, code)
GROUP BY split, code, visits
