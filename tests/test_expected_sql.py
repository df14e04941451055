"""Every job that has expected-result SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from tarmac.plans import codes, evaluation, history, ingest, monitoring, preparation, reports, streams, updates

from tests.helpers import assert_same_rows

CASES = [
    (preparation.null_profile, preparation.NULL_PROFILE_SQL),
    (preparation.flight_data_audit, preparation.FLIGHT_DATA_AUDIT_SQL),
    (preparation.threshold_label, preparation.THRESHOLD_LABEL_SQL),
    (preparation.convert_units, preparation.CONVERT_UNITS_SQL),
    (preparation.drop_incomplete, preparation.DROP_INCOMPLETE_SQL),
    (preparation.clean_flights, preparation.CLEAN_FLIGHTS_SQL),
    (preparation.index_categories, preparation.INDEX_CATEGORIES_SQL),
    (preparation.bucketize_departure, preparation.BUCKETIZE_DEPARTURE_SQL),
    (preparation.one_hot_encode, preparation.ONE_HOT_ENCODE_SQL),
    (preparation.assemble_indexed, preparation.ASSEMBLE_INDEXED_SQL),
    (preparation.assemble_one_hot, preparation.ASSEMBLE_ONE_HOT_SQL),
    (preparation.encoding_lookup, preparation.ENCODING_LOOKUP_SQL),
    (preparation.top_k_categories, preparation.TOP_K_CATEGORIES_SQL),
    (preparation.split_rows, preparation.SPLIT_ROWS_SQL),
    (preparation.split_ratio, preparation.SPLIT_RATIO_SQL),
    (preparation.prepare_classification_set, preparation.PREPARE_CLASSIFICATION_SET_SQL),
    (preparation.prepare_regression_set, preparation.PREPARE_REGRESSION_SET_SQL),
    (preparation.preview_rows, preparation.PREVIEW_ROWS_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.confusion_cells, evaluation.CONFUSION_CELLS_SQL),
    (evaluation.accuracy, evaluation.ACCURACY_SQL),
    (evaluation.precision, evaluation.PRECISION_SQL),
    (evaluation.recall, evaluation.RECALL_SQL),
    (evaluation.f1_positive, evaluation.F1_POSITIVE_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.rmse, evaluation.RMSE_SQL),
    (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    (evaluation.metrics_by_carrier, evaluation.METRICS_BY_CARRIER_SQL),
    (reports.delay_rate_by_carrier_month, reports.DELAY_RATE_BY_CARRIER_MONTH_SQL),
    (reports.delay_rate_by_origin_bucket, reports.DELAY_RATE_BY_ORIGIN_BUCKET_SQL),
    (updates.merge_delay_updates, updates.MERGE_DELAY_UPDATES_SQL),
    (ingest.flight_csv_ingest, ingest.FLIGHT_CSV_INGEST_SQL),
    (streams.stream_ingest_flights, preparation.CLEAN_FLIGHTS_SQL),
    (streams.stream_merge_delay_updates, updates.MERGE_DELAY_UPDATES_SQL),
    (streams.stream_daily_delay_rate, streams.STREAM_DAILY_DELAY_RATE_SQL),
    (streams.stream_feed_ingest, ingest.FLIGHT_CSV_INGEST_SQL),
    (codes.standardise_codes, codes.STANDARDISE_CODES_SQL),
    (history.flight_delay_history, history.FLIGHT_DELAY_HISTORY_SQL),
    (monitoring.input_drift_by_month, monitoring.INPUT_DRIFT_BY_MONTH_SQL),
    (monitoring.reconcile_sources, monitoring.RECONCILE_SOURCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_expected_sql(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), sql, small_dir)


ODD_CASES = [
    (codes.standardise_codes, codes.STANDARDISE_CODES_SQL),
    (history.flight_delay_history, history.FLIGHT_DELAY_HISTORY_SQL),
    (monitoring.input_drift_by_month, monitoring.INPUT_DRIFT_BY_MONTH_SQL),
    (monitoring.reconcile_sources, monitoring.RECONCILE_SOURCES_SQL),
    (preparation.clean_flights, preparation.CLEAN_FLIGHTS_SQL),
    (preparation.flight_data_audit, preparation.FLIGHT_DATA_AUDIT_SQL),
    (preparation.null_profile, preparation.NULL_PROFILE_SQL),
    (preparation.encoding_lookup, preparation.ENCODING_LOOKUP_SQL),
    (evaluation.metrics_by_carrier, evaluation.METRICS_BY_CARRIER_SQL),
    (updates.merge_delay_updates, updates.MERGE_DELAY_UPDATES_SQL),
    (ingest.flight_csv_ingest, ingest.FLIGHT_CSV_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[j.__name__ for j, _ in ODD_CASES])
def test_odd_tables_match_expected_sql(spark, data_root, job, sql):
    """Tables with extra NULLs, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), sql, odd)
