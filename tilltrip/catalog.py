"""Registry of all jobs that read the input tables, keyed by job name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tilltrip.plans import (
    evaluation,
    features,
    full_run,
    incremental,
    ingest,
    inspection,
    narrow_features,
    overlap,
    profiles,
    quality,
    selection,
    training,
    workflows,
)
from tilltrip.streaming import jobs as streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        ingest.load_scan_files,
        ingest.scan_file_rejects,
        ingest.clean_scan_lines,
        ingest.fill_missing_categories,
        inspection.first_lines_preview,
        inspection.nested_baskets,
        inspection.paged_baskets,
        inspection.reviewed_visit_lines,
        inspection.debug_sample_lines,
        quality.duplicate_line_audit,
        quality.visit_counts,
        quality.scan_quality_report,
        quality.conflicting_visits,
        quality.cleaning_impact_by_department,
        quality.item_category_conflicts,
        quality.train_test_fineline_drift,
        quality.approx_department_cardinalities,
        quality.approx_basket_size_quantiles,
        quality.approx_heavy_items,
        features.prepare_department_features,
        features.prepare_fineline_features,
        features.prepared_fineline_statistics,
        features.visit_fineline_totals,
        features.feature_vocabulary,
        features.department_fineline_vectors,
        features.visit_summary_features,
        narrow_features.encode_items_by_trip_type,
        narrow_features.compress_fineline_features,
        features.fineline_chi_square,
        features.category_label_information,
        profiles.trip_type_department_profile,
        profiles.trip_type_top_finelines,
        profiles.trip_type_weekday_profile,
        profiles.trip_type_department_lift,
        profiles.department_pair_affinity,
        profiles.frequent_fineline_sets,
        profiles.trip_type_department_rules,
        profiles.cluster_visits,
        overlap.department_fineline_sets,
        overlap.department_fineline_overlap,
        overlap.department_overlap_with_missing_codes,
        overlap.department_overlap_check,
        overlap.ambiguous_finelines,
        overlap.department_overlap_groups,
        training.train_and_submit_departments,
        training.train_and_submit_finelines,
        training.retrain_after_reviews,
        training.forest_trip_classifier,
        training.logistic_fineline_classifier,
        training.predict_trip_types,
        training.svm_trip_classifier,
        training.score_with_saved_model,
        training.explain_visit_predictions,
        training.boosted_split_importance,
        training.forest_impurity_importance,
        training.logistic_department_weights,
        evaluation.class_index,
        evaluation.stratified_folds,
        evaluation.approx_stratified_folds,
        evaluation.baseline_log_loss,
        evaluation.cross_validate_boosted_trees,
        evaluation.out_of_fold_predictions,
        evaluation.trip_confusion_matrix,
        evaluation.tune_boosted_trees,
        evaluation.tune_random_forest,
        evaluation.compare_classifiers,
        evaluation.learning_curve,
        evaluation.permutation_importance,
        selection.select_model_from_grid,
        selection.calibrate_and_submit,
        incremental.upsert_visit_department_units,
        incremental.merge_label_reviews,
        full_run.run_all_stages,
        workflows.run_steps_from_loaded_files,
        workflows.run_chosen_learners,
        workflows.submit_from_tuned_model,
        workflows.blend_and_submit,
        streams.stream_clean_scans,
        streams.stream_visit_fineline_rows,
        streams.stream_hourly_department_units,
        streams.stream_trip_type_profile,
        streams.stream_unseen_categories,
        streams.stream_score_visits,
    )
}
