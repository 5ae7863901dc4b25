"""Key columns of each registered query's result, used to match rows in comparisons."""

KEYS = {
    "current_scores": ["run_id", "sample_key"],
    "threshold_scores": ["run_id", "sample_key"],
    "confusion_matrix": ["run_id", "label", "prediction"],
    "binary_metrics": ["run_id"],
    "roc_auc": ["run_id"],
    "roc_curve": ["run_id", "point_idx"],
    "score_histogram": ["run_id", "label", "bin"],
    "score_density": ["run_id", "label", "grid_idx"],
    "loss_and_accuracy": ["run_id"],
    "evaluation_summary": ["run_id"],
    "metrics_by_course": ["run_id", "course_code"],
    "score_stream_confusion": ["run_id", "label", "prediction"],
    "readings_stream_upsert": ["student_key", "feature_idx", "week"],
    "course_week_activity_stream": ["course_code", "feature_idx", "week"],
    "late_readings_watermark": ["reading_id"],
    "early_stop_from_log": ["run_id"],
    "model_roundtrip": ["run_id"],
    "dedupe_sample_exports": ["sample_id"],
    "class_counts": ["split", "label"],
    "shape_profile": ["n_rows", "n_cols"],
    "ingest_summary": [],
    "ingest_sample_files": ["sample_id"],
    "conform_shape": ["sample_id"],
    "replace_corrupt": ["sample_id"],
    "sample_range": ["sample_id"],
    "flatten_named": ["sample_id", "cell_index"],
    "to_time_major": ["sample_id"],
    "explode_cells": ["sample_id", "feature_idx", "step"],
    "class_feature_profile": ["label", "split", "feature_idx", "week"],
    "jitter": ["sample_id"],
    "scale": ["sample_id"],
    "inject_outliers": ["sample_id"],
    "random_replace": ["sample_id"],
    "magnitude_warp": ["sample_id"],
    "class_bias": ["sample_id"],
    "perturb_chain": ["sample_id"],
    "augment_dataset": ["sample_id"],
    "split_exact": ["sample_id"],
    "assign_batches": ["epoch", "sample_id"],
    "sample_background": ["sample_id"],
    "sample_per_class": ["sample_id"],
    "score_sequences": ["run_id", "sample_id"],
    "score_variable_length": ["run_id", "sample_id"],
    "evaluate_model_job": ["run_id"],
    "write_samples": ["path"],
}
