SELECT visit_id, label AS trip_type, fold FROM folded_visits
