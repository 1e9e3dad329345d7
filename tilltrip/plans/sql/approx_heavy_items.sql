SELECT item_id, count(*) AS line_count, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM raw_lines
WHERE item_id IS NOT NULL
GROUP BY item_id
QUALIFY line_count * 1000 >= total_lines
