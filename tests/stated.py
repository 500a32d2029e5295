"""Map each built-in job that can be expressed in SQL to its reference query."""

from seqloom.plans import (
    batches,
    batches_sql,
    datasets,
    datasets_sql,
    forecasts,
    forecasts_sql,
    scaling,
    scaling_sql,
    sequences,
    sequences_sql,
    serialized,
    serialized_sql,
    source_audits,
    source_audits_sql,
    splits,
    splits_sql,
    stored_runs,
    stored_runs_sql,
    upkeep,
    upkeep_sql,
)

REFERENCE_SQL = {
    datasets.preprocessing_job: datasets_sql.PREPROCESSED_DATASETS,
    datasets.mode_datasets_job: datasets_sql.MODE_DATASETS,
    datasets.backtest_datasets: datasets_sql.BACKTEST_DATASETS,
    datasets.example_validation: datasets_sql.EXAMPLE_VERDICTS,
    datasets.event_sequence_datasets: datasets_sql.EVENT_SEQUENCE_DATASETS,
    sequences.station_year_examples: sequences_sql.STATION_YEAR_EXAMPLES,
    sequences.reading_gaps: sequences_sql.READING_GAPS,
    sequences.yearly_shard_scan: sequences_sql.YEARLY_SHARD_SCAN,
    sequences.dense_season_calendar: sequences_sql.DENSE_SEASON_CALENDAR,
    sequences.multi_element_examples: sequences_sql.MULTI_ELEMENT_EXAMPLES,
    sequences.all_element_sequences: sequences_sql.ALL_ELEMENT_SEQUENCES,
    source_audits.selection_funnel: source_audits_sql.SELECTION_FUNNEL,
    source_audits.unmatched_station_ids: source_audits_sql.UNMATCHED_STATION_IDS,
    source_audits.conflicting_readings: source_audits_sql.CONFLICTING_READINGS,
    source_audits.sequence_coverage: source_audits_sql.SEQUENCE_COVERAGE,
    splits.station_holdout_split: splits_sql.STATION_HOLDOUT_SPLIT,
    splits.relabel_examples: splits_sql.RELABEL_EXAMPLES,
    splits.mode_routing: splits_sql.MODE_ROUTING,
    splits.split_summary: splits_sql.SPLIT_SUMMARY,
    splits.split_leakage_audit: splits_sql.SPLIT_LEAKAGE_AUDIT,
    scaling.zscore_fit: scaling_sql.ZSCORE_FIT,
    scaling.cutoff_year_fits: scaling_sql.CUTOFF_YEAR_FITS,
    scaling.apply_stored_transform: scaling_sql.EXAMPLES_SCALED_BY_STORED_TRANSFORM,
    scaling.per_column_transforms: scaling_sql.PER_COLUMN_TRANSFORMS,
    scaling.scaled_feature_drift: scaling_sql.SCALED_FEATURE_DRIFT,
    stored_runs.run_catalog: stored_runs_sql.RUN_CATALOG,
    stored_runs.transform_on_read: stored_runs_sql.RECORDS_SCALED_ON_READ,
    stored_runs.rescale_runs_to_latest_transform: stored_runs_sql.RECORDS_ON_LATEST_TRANSFORM,
    stored_runs.run_feature_comparison: stored_runs_sql.RUN_FEATURE_COMPARISON,
    stored_runs.sentinel_loss_audit: stored_runs_sql.SENTINEL_LOSS_AUDIT,
    batches.testing_batches: batches_sql.TESTING_BATCHES,
    batches.testing_batches_on_latest_transform: batches_sql.TESTING_BATCHES_ON_LATEST_TRANSFORM,
    batches.sparse_testing_batches: batches_sql.SPARSE_TESTING_BATCHES,
    batches.training_feed_progress: batches_sql.TRAINING_FEED_PROGRESS,
    batches.model_inputs: batches_sql.MODEL_INPUTS,
    batches.sparse_batch_entries: batches_sql.SPARSE_BATCH_ENTRIES,
    batches.sparse_entries_without_padding: batches_sql.SPARSE_ENTRIES_WITHOUT_PADDING,
    batches.dense_from_sparse_batches: batches_sql.PADDED_VALIDATION_RECORDS,
    batches.text_sequence_batches: batches_sql.TEXT_SEQUENCE_BATCHES,
    batches.batch_shapes: batches_sql.BATCH_SHAPES,
    serialized.record_file_datasets: serialized_sql.FED_DATASETS,
    upkeep.merge_revisions: upkeep_sql.MERGED_MEASUREMENTS,
    upkeep.revised_examples: upkeep_sql.REVISED_EXAMPLES,
    upkeep.refresh_examples_late_rows: upkeep_sql.REFRESHED_EXAMPLES,
    forecasts.persistence_baseline: forecasts_sql.PERSISTENCE_BASELINE,
    forecasts.station_forecast_models: forecasts_sql.STATION_FORECAST_MODELS,
}
