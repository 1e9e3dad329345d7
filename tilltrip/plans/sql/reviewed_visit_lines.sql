SELECT * FROM raw_lines WHERE visit_id IN (SELECT visit_id FROM label_reviews)
